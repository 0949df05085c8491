import os

import pytest

from tests.oracle import assert_matches_sql, duck
from tidewater.plans import clicks as C
from tidewater.plans import exports as X
from tidewater.plans import text as T

CASES = [
    (T.batch_word_count, T.BATCH_WORD_COUNT_SQL),
    (T.word_count_text_export, T.WORD_COUNT_TEXT_EXPORT_SQL),
    (T.line_token_pairs, T.LINE_TOKEN_PAIRS_SQL),
    (T.file_running_word_count, T.FILE_RUNNING_WORD_COUNT_SQL),
    (C.click_filter_to_csv, C.CLICK_FILTER_TO_CSV_SQL),
    (C.click_sessionization, C.CLICK_SESSIONIZATION_SQL),
    (C.click_url_params, C.CLICK_URL_PARAMS_SQL),
    (C.product_order_attribution, C.PRODUCT_ORDER_ATTRIBUTION_SQL),
    (C.click_funnel_pattern, C.CLICK_FUNNEL_PATTERN_SQL),
    (X.csv_dialect_ingest, X.CSV_DIALECT_INGEST_SQL),
    (X.csv_pruned_scan, X.CSV_PRUNED_SCAN_SQL),
    (X.tab_primitive_values, X.TAB_PRIMITIVE_VALUES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), duck(base), sql, tol=1e-9, what=job.__name__)


def test_tab_values_and_rejects_cover_every_token(spark, base):
    con = duck(base)
    total = con.execute("""SELECT sum(len(string_split(line, chr(9)))) FROM raw_file_lines
                           WHERE starts_with(file_name, 'numbers/')""").fetchall()[0][0]
    assert X.tab_primitive_values(spark, base).count() + X.tab_rejected_tokens(spark, base).count() == total
