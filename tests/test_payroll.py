import os

import pytest

from tests.oracle import assert_matches_sql, duck
from tidewater.plans import gateways as G
from tidewater.plans import payroll as P

CASES = [
    (P.payroll_group_summary, P.PAYROLL_GROUP_SUMMARY_SQL),
    (P.payroll_sum_min, P.PAYROLL_SUM_MIN_SQL),
    (P.lowest_salary_row, P.LOWEST_SALARY_ROW_SQL),
    (P.payroll_grouping_sets, P.PAYROLL_GROUPING_SETS_SQL),
    (P.salary_sliding_sum, P.SALARY_SLIDING_SUM_SQL),
    (P.salary_window_fold, P.SALARY_WINDOW_FOLD_SQL),
    (P.payroll_grade_join, P.PAYROLL_GRADE_JOIN_SQL),
    (P.payroll_grade_left_join, P.PAYROLL_GRADE_LEFT_JOIN_SQL),
    (P.grade_payroll_right_join, P.GRADE_PAYROLL_RIGHT_JOIN_SQL),
    (P.staff_payroll_full_join, P.STAFF_PAYROLL_FULL_JOIN_SQL),
    (P.staff_payroll_cogroup, P.STAFF_PAYROLL_COGROUP_SQL),
    (P.payroll_staff_version_join, P.PAYROLL_STAFF_VERSION_JOIN_SQL),
    (P.payroll_add_udf, P.PAYROLL_ADD_UDF_SQL),
    (P.salary_projection_rounds, P.SALARY_PROJECTION_ROUNDS_SQL),
    (P.staff_chain_depth, P.STAFF_CHAIN_DEPTH_SQL),
    (P.staff_inherited_dept, P.STAFF_INHERITED_DEPT_SQL),
    (P.staff_team_payroll, P.STAFF_TEAM_PAYROLL_SQL),
    (P.payroll_reversal_audit, P.PAYROLL_REVERSAL_AUDIT_SQL),
    (G.gateway_union_all, G.GATEWAY_UNION_ALL_SQL),
    (G.gateway_union_distinct, G.GATEWAY_UNION_DISTINCT_SQL),
    (G.gateway_intersect, G.GATEWAY_INTERSECT_SQL),
    (G.gateway_intersect_all, G.GATEWAY_INTERSECT_ALL_SQL),
    (G.gateway_minus, G.GATEWAY_MINUS_SQL),
    (G.gateway_minus_all, G.GATEWAY_MINUS_ALL_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), duck(base), sql, tol=1e-9, what=job.__name__)
