import os

from tests.oracle import assert_matches_sql, duck
from tidewater.streaming import landing


def test_outcomes_match_sql(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert_matches_sql(landing.landing_folder_load(spark, base), duck(base), landing.LANDING_FOLDER_LOAD_SQL)


def test_every_line_of_odd_files_has_one_outcome(spark, data_root):
    base = os.path.join(data_root, "odd")
    found = landing.landing_folder_load(spark, base)
    assert found.count() == spark.read.parquet(f"{base}/raw_file_lines.parquet").count()


def test_later_files_load_without_the_earlier_ones(spark, tmp_path):
    # Made-up files, one broken line in each.
    files = {
        "clicklog/a.csv": "Ann,01/02/2024 10:00:00,./home\nAnn,never,./home\n",
        "export/b.csv": 'f1,f2,f3,f4\n"x, ""y""",2024-02-01 10:00:00,7,1.5\n"open,,,\n',
        "numbers/c.txt": "1\t-2\tx\nnone\n",
        "other/d.txt": "what is this\n",
    }
    source, target = tmp_path / "in", tmp_path / "out"

    def put(name, text):
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_text(text)

    def count(table):
        return spark.read.parquet(str(target / table)).count()

    for name, text in files.items():
        put(name, text)
    landing.load_folder(spark, str(source), str(target))
    assert [count(t) for t in ("clicks", "exports", "numbers", "rejected")] == [1, 1, 2, 4]
    rejected = {(r.file_name, r.line_no, r.line) for r in spark.read.parquet(str(target / "rejected")).collect()}
    assert ("export/b.csv", 3, '"open,,,') in rejected and ("clicklog/a.csv", 2, "Ann,never,./home") in rejected
    put("clicklog/later.csv", "Bo,01/02/2024 11:00:00,./cart\n")
    landing.load_folder(spark, str(source), str(target))
    assert [count(t) for t in ("clicks", "exports", "numbers", "rejected")] == [2, 1, 2, 4]
