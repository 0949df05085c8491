from tidewater.session import run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base and not base.endswith("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(base + "/job-") and first != second
