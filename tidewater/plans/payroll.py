"""Jobs over payroll payments, pay grades, the staff directory and title versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import plain_decimal
from tidewater.functions.udfs import register_add
from tidewater.operators.forest import cycles, nearest_above, sums_below
from tidewater.operators.iterate import iterate_bulk
from tidewater.operators.joins import asof_latest
from tidewater.operators.windows import floor_time, sliding_by_panes, us, utc_day
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table

PAY_COLUMNS = ["pay_id", "emp_id", "grade", "salary", "ts"]


def _pay(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payroll_events")


def _grades(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pay_grades")


# --- aggregates --------------------------------------------------------------

def payroll_group_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per employee: payment count, total, first and last payment, and the distinct grades paid at."""
    return _pay(spark, base).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("salary").alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.array_sort(F.collect_set("grade")).alias("grades"),
    )


PAYROLL_GROUP_SUMMARY_SQL = """
SELECT emp_id, count(*) AS n, sum(salary) AS total, min(ts) AS first_ts, max(ts) AS last_ts,
       list_sort(list_distinct(list(grade))) AS grades
FROM payroll_events GROUP BY emp_id
"""


def payroll_sum_min(spark: SparkSession, base: str) -> DataFrame:
    """Sum of salary and minimum grade, both over the whole input."""
    return _pay(spark, base).agg(F.sum("salary").alias("salary_sum"), F.min("grade").alias("grade_min"))


PAYROLL_SUM_MIN_SQL = "SELECT sum(salary) AS salary_sum, min(grade) AS grade_min FROM payroll_events"


def lowest_salary_row(spark: SparkSession, base: str) -> DataFrame:
    """The whole payment rows holding the lowest and the highest salary (ties: smaller pay_id, earlier ts)."""
    p = _pay(spark, base).where(F.col("salary").isNotNull())
    row = [F.col(c).alias(c) for c in PAY_COLUMNS]
    lo = F.min(F.struct(F.col("salary").alias("_k"), F.col("pay_id").alias("_p"), F.col("ts").alias("_t"), *row))
    hi = F.min(F.struct((-F.col("salary")).alias("_k"), F.col("pay_id").alias("_p"), F.col("ts").alias("_t"), *row))
    both = p.agg(lo.alias("lo"), hi.alias("hi"))
    picked = both.select(F.explode(F.array(
        F.struct(F.lit("min").alias("which"), F.col("lo").alias("r")),
        F.struct(F.lit("max").alias("which"), F.col("hi").alias("r")),
    )).alias("x")).where(F.col("x.r").isNotNull())
    return picked.select(F.col("x.which").alias("which"), *[F.col(f"x.r.{c}").alias(c) for c in PAY_COLUMNS])


LOWEST_SALARY_ROW_SQL = """
(SELECT 'min' AS which, pay_id, emp_id, grade, salary, ts FROM payroll_events WHERE salary IS NOT NULL
 ORDER BY salary, pay_id, ts LIMIT 1)
UNION ALL
(SELECT 'max' AS which, pay_id, emp_id, grade, salary, ts FROM payroll_events WHERE salary IS NOT NULL
 ORDER BY salary DESC, pay_id, ts LIMIT 1)
"""


def payroll_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Totals by (grade, day), by grade and overall in one pass; level is the grouping id."""
    p = _pay(spark, base).withColumn("day", utc_day(F.col("ts")))
    g = p.groupingSets([["grade", "day"], ["grade"], []], "grade", "day").agg(
        F.grouping_id("grade", "day").cast("int").alias("level"),
        F.count(F.lit(1)).alias("n"),
        F.sum("salary").alias("total"),
    )
    return g.select("grade", "day", "level", "n", "total")


PAYROLL_GROUPING_SETS_SQL = """
SELECT grade, day, CAST(grouping(grade, day) AS INTEGER) AS level, count(*) AS n, sum(salary) AS total
FROM (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM payroll_events)
GROUP BY GROUPING SETS ((grade, day), (grade), ())
"""


def salary_sliding_sum(spark: SparkSession, base: str) -> DataFrame:
    """Salary per employee over one-hour windows sliding every ten minutes (from ten-minute panes)."""
    return sliding_by_panes(
        _pay(spark, base), ["emp_id"], "ts", us(1, "h"), us(10, "min"),
        {"salary_sum": ("sum", F.col("salary")), "n": ("count", F.lit(1))},
    )


SALARY_SLIDING_SUM_SQL = """
WITH p AS (SELECT emp_id, salary, epoch_us(ts) // 600000000 AS pane FROM payroll_events),
f AS (SELECT emp_id, salary, pane - k AS ws FROM p, range(6) t(k))
SELECT emp_id, (make_timestamp(ws * 600000000) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(ws * 600000000 + 3600000000) AT TIME ZONE 'UTC') AS window_end,
       sum(salary) AS salary_sum, count(*) AS n
FROM f GROUP BY emp_id, ws
"""


def salary_window_fold(spark: SparkSession, base: str, seed: str = "seed:") -> DataFrame:
    """Per employee and sliding window, salaries in time order folded onto a seed string.

    Each salary is written as the shortest decimal that reads back to the
    same double, always with a fractional part.
    """
    step, size = us(10, "min"), us(1, "h")
    p = _pay(spark, base).where(F.col("salary").isNotNull())
    last = F.unix_micros(floor_time(F.col("ts"), step))
    starts = F.transform(F.sequence(F.lit(0), F.lit(size // step - 1)),
                         lambda k: F.timestamp_micros(last - k.cast("long") * F.lit(step).cast("long")))
    fanned = p.select("emp_id", "ts", "pay_id", plain_decimal(F.col("salary")).alias("_txt"),
                      F.explode(starts).alias("window_start"))
    agg = fanned.groupBy("emp_id", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("ts", "pay_id", "_txt"))).alias("_vals")
    )
    return agg.select(
        "emp_id", "window_start",
        F.concat(F.lit(seed), F.array_join(F.transform("_vals", lambda v: v["_txt"]), "")).alias("folded"),
    )


SALARY_WINDOW_FOLD_SQL = """
WITH p AS (SELECT emp_id, pay_id, ts, CAST(salary AS VARCHAR) AS txt, epoch_us(ts) // 600000000 AS pane
           FROM payroll_events WHERE salary IS NOT NULL),
f AS (SELECT *, pane - k AS ws FROM p, range(6) t(k))
SELECT emp_id, (make_timestamp(ws * 600000000) AT TIME ZONE 'UTC') AS window_start, 'seed:' || string_agg(txt, '' ORDER BY ts, pay_id) AS folded
FROM f GROUP BY emp_id, ws
"""


# --- joins -------------------------------------------------------------------

def payroll_grade_join(spark: SparkSession, base: str) -> DataFrame:
    """Payments joined to their grade: employee, salary and the grade's rate plus one."""
    j = _pay(spark, base).join(_grades(spark, base), "grade", "inner")
    return j.select("pay_id", "emp_id", "salary", "grade", (F.col("rate") + 1).alias("rate_plus_one"))


PAYROLL_GRADE_JOIN_SQL = """
SELECT p.pay_id, p.emp_id, p.salary, p.grade, g.rate + 1 AS rate_plus_one
FROM payroll_events p JOIN pay_grades g ON p.grade = g.grade
"""


def payroll_grade_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Every payment with its grade's rate, or a default rate of 1 when the grade is unknown."""
    g = _grades(spark, base).select("grade", "rate", F.lit(True).alias("_m"))
    j = _pay(spark, base).join(g, "grade", "left")
    return j.select(
        "pay_id", "emp_id", "grade", "salary",
        F.when(F.col("_m").isNotNull(), F.col("rate")).otherwise(F.lit(1.0)).alias("rate"),
        F.col("_m").isNotNull().alias("matched"),
    )


PAYROLL_GRADE_LEFT_JOIN_SQL = """
SELECT p.pay_id, p.emp_id, p.grade, p.salary, CASE WHEN g.grade IS NULL THEN 1.0 ELSE g.rate END AS rate,
       g.grade IS NOT NULL AS matched
FROM payroll_events p LEFT JOIN pay_grades g ON p.grade = g.grade
"""


def grade_payroll_right_join(spark: SparkSession, base: str) -> DataFrame:
    """Payments right-joined to grades: every grade kept, including grades nobody was paid at.

    Written as the inner pairs plus the unpaid grades, so the small grade
    table is the broadcast side and the payments are never shuffled.
    """
    pay = _pay(spark, base)
    grades = _grades(spark, base)
    pairs = pay.join(grades, "grade", "inner").select("grade", "grade_name", "rate", "pay_id", "salary")
    paid = pay.select("grade").distinct()
    unpaid = grades.join(paid, "grade", "left_anti").select(
        "grade", "grade_name", "rate", F.lit(None).cast("long").alias("pay_id"), F.lit(None).cast("double").alias("salary")
    )
    return pairs.unionByName(unpaid)


GRADE_PAYROLL_RIGHT_JOIN_SQL = """
SELECT g.grade, g.grade_name, g.rate, p.pay_id, p.salary
FROM payroll_events p RIGHT JOIN pay_grades g ON p.grade = g.grade
"""


def staff_payroll_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of staff and payments on employee id."""
    staff = read_table(spark, base, "staff").select(F.col("id").alias("staff_id"), "name")
    pay = _pay(spark, base).select("pay_id", "emp_id", "salary", "ts")
    j = staff.join(pay, staff["staff_id"] == pay["emp_id"], "full")
    return j.select("staff_id", "name", "pay_id", "emp_id", "salary", "ts")


STAFF_PAYROLL_FULL_JOIN_SQL = """
SELECT s.id AS staff_id, s.name, p.pay_id, p.emp_id, p.salary, p.ts
FROM staff s FULL JOIN payroll_events p ON s.id = p.emp_id
"""


def staff_payroll_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """For each id on either side: the directory names, the sorted payment ids and the salary total."""
    names = read_table(spark, base, "staff").groupBy("id").agg(F.collect_list("name").alias("names"))
    pays = _pay(spark, base).groupBy(F.col("emp_id").alias("id")).agg(
        F.array_sort(F.collect_list("pay_id")).alias("pay_ids"), F.sum("salary").alias("total")
    )
    j = names.join(pays, "id", "full")
    return j.select(
        "id",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        F.coalesce("pay_ids", F.array().cast("array<bigint>")).alias("pay_ids"),
        "total",
    )


STAFF_PAYROLL_COGROUP_SQL = """
WITH s AS (SELECT id, list(name) AS names FROM staff GROUP BY id),
p AS (SELECT emp_id AS id, list_sort(list(pay_id)) AS pay_ids, sum(salary) AS total FROM payroll_events GROUP BY emp_id)
SELECT coalesce(s.id, p.id) AS id, coalesce(s.names, []::VARCHAR[]) AS names,
       coalesce(p.pay_ids, []::BIGINT[]) AS pay_ids, p.total
FROM s FULL JOIN p ON s.id = p.id
"""


def title_versions(spark: SparkSession, base: str) -> DataFrame:
    """Valid title versions: start = trimmed epoch milliseconds; one version per (person, start).

    Among versions with the same start the smallest title (binary order) wins.
    """
    v = read_table(spark, base, "staff_versions")
    raw = F.trim(F.col("t_proctime"))
    # Digits beyond the range of timestamps are no time; their version is ignored.
    millis = F.when(raw.rlike(r"\A[0-9]+\z"), raw.try_cast("long"))
    valid = v.where(millis <= 9_223_372_036_854_775).select("t_id", "t_value", F.timestamp_millis(millis).alias("valid_from"))
    return valid.groupBy("t_id", "valid_from").agg(F.min("t_value").alias("t_value"))


def payroll_staff_version_join(spark: SparkSession, base: str) -> DataFrame:
    """Each payment with the staff title version in force at the payment time (an as-of join)."""
    pay = _pay(spark, base).select("pay_id", "emp_id", "ts", "salary")
    versions = title_versions(spark, base)
    j = asof_latest(pay, versions, ["emp_id"], ["t_id"], "ts", "valid_from", [], ["t_value"])
    return j.select("pay_id", "emp_id", "ts", "salary", F.col("t_value").alias("title"),
                    F.col("asof_time").alias("valid_from"))


PAYROLL_STAFF_VERSION_JOIN_SQL = """
WITH v AS (SELECT t_id, (make_timestamp(CAST(trim(t_proctime) AS BIGINT) * 1000) AT TIME ZONE 'UTC') AS valid_from, min(t_value) AS t_value
           FROM staff_versions WHERE t_proctime IS NOT NULL AND regexp_full_match(trim(t_proctime), '[0-9]+')
           GROUP BY ALL)
SELECT p.pay_id, p.emp_id, p.ts, p.salary,
       (SELECT arg_max(t_value, valid_from) FROM v WHERE v.t_id = p.emp_id AND v.valid_from <= p.ts) AS title,
       (SELECT max(valid_from) FROM v WHERE v.t_id = p.emp_id AND v.valid_from <= p.ts) AS valid_from
FROM payroll_events p
"""


# --- user functions ----------------------------------------------------------

def payroll_add_udf(spark: SparkSession, base: str) -> DataFrame:
    """A named SQL function ``add`` (int and double forms) applied to payments."""
    register_add(spark)
    _pay(spark, base).createOrReplaceTempView("payroll_events_for_add")
    return spark.sql(
        "SELECT pay_id, add_int(grade, 1) AS next_grade, add_double(salary, 100.0D) AS salary_bonus "
        "FROM payroll_events_for_add"
    )


PAYROLL_ADD_UDF_SQL = """
SELECT pay_id, grade + 1 AS next_grade, salary + 100.0 AS salary_bonus FROM payroll_events
"""


# --- iterations --------------------------------------------------------------

def salary_projection_rounds(spark: SparkSession, base: str, rounds: int = 12) -> DataFrame:
    """Project each employee's total pay forward by a grade-rate raise applied to the whole table per round."""
    pay = _pay(spark, base)
    totals = pay.groupBy("emp_id").agg(F.coalesce(F.sum("salary"), F.lit(0.0)).alias("base"))
    staff = read_table(spark, base, "staff").select(F.col("id").alias("emp_id"), "grade")
    rates = staff.join(_grades(spark, base).select("grade", "rate"), "grade", "left").select("emp_id", "rate")
    table = totals.join(rates, "emp_id", "left").select(
        "emp_id", "base", F.coalesce("rate", F.lit(0.0)).alias("rate")
    ).withColumn("projected", F.col("base"))

    def raise_once(df: DataFrame) -> DataFrame:
        return df.withColumn("projected", F.col("projected") * (F.lit(1.0) + F.col("rate") / F.lit(100.0)))

    return iterate_bulk(table, raise_once, rounds, checkpoint_every=4)


SALARY_PROJECTION_ROUNDS_SQL = """
WITH b AS (SELECT emp_id, coalesce(sum(salary), 0.0) AS base FROM payroll_events GROUP BY emp_id),
r AS (SELECT s.id AS emp_id, g.rate FROM staff s LEFT JOIN pay_grades g ON s.grade = g.grade)
SELECT b.emp_id, b.base, coalesce(r.rate, 0.0) AS rate, b.base * pow(1 + coalesce(r.rate, 0.0) / 100, 12) AS projected
FROM b LEFT JOIN r ON b.emp_id = r.emp_id
"""


def _managers(spark: SparkSession, base: str) -> DataFrame:
    """Each staff row with ``up``: its manager id when that manager is in the directory, else null."""
    staff = read_table(spark, base, "staff").select("id", "manager_id", "dept")
    known = staff.select(F.col("id").alias("manager_id"), F.lit(True).alias("_known"))
    j = staff.join(known, "manager_id", "left")
    return j.select("id", "dept", F.when(F.col("_known"), F.col("manager_id")).alias("up"))


def staff_chain_depth(spark: SparkSession, base: str, max_depth: int = 64) -> DataFrame:
    """Climb each management chain to its top; depth and top person, null beyond ``max_depth`` steps.

    Climbing goes by pointer jumping: each round, every row still climbing
    moves its pointer to its pointer's pointer, so the distance it covers
    doubles and chains up to ``max_depth`` finish in about log2(max_depth) + 1
    rounds. Rows that reach a top leave; rows whose distance passes the limit
    (long chains and management cycles) stop with null depth and top.
    """
    links = _managers(spark, base).select("id", "up")
    tops = links.where(F.col("up").isNull()).select("id", F.lit(0).alias("depth"), F.col("id").alias("top_id"))
    climbing = links.where(F.col("up").isNotNull()).select("id", F.col("up").alias("nxt"), F.lit(1).alias("dist"))
    shared_dir(spark)
    done = tops.checkpoint()
    rounds = max_depth.bit_length() + 1
    for _ in range(rounds):
        # Where each pointer stands: finished rows know their depth and top, climbing rows their next pointer.
        state = done.select(F.col("id").alias("nxt"), F.col("depth").alias("_d"), F.col("top_id").alias("_top"),
                            F.lit(None).cast("long").alias("_n2"), F.lit(None).cast("int").alias("_dist2")) \
            .unionByName(climbing.select(F.col("id").alias("nxt"), F.lit(None).cast("int").alias("_d"),
                                         F.lit(None).cast("long").alias("_top"), F.col("nxt").alias("_n2"),
                                         F.col("dist").alias("_dist2")))
        step = climbing.join(state, "nxt", "left")
        finished = step.where(F.col("_top").isNotNull()).select(
            "id", (F.col("dist") + F.col("_d")).alias("depth"), F.col("_top").alias("top_id"))
        moved = step.where(F.col("_n2").isNotNull()).select(
            "id", F.col("_n2").alias("nxt"), (F.col("dist") + F.col("_dist2")).alias("dist"))
        done = done.unionByName(finished.where(F.col("depth") <= max_depth)).checkpoint()
        climbing = moved.where(F.col("dist") <= max_depth).checkpoint()
        if climbing.isEmpty():
            break
    staff_ids = read_table(spark, base, "staff").select("id")
    return staff_ids.join(done, "id", "left").select("id", F.col("depth").cast("int").alias("depth"), "top_id")


STAFF_CHAIN_DEPTH_SQL = """
WITH RECURSIVE up AS (
  SELECT s.id, CASE WHEN m.id IS NOT NULL THEN s.manager_id END AS up FROM staff s LEFT JOIN staff m ON s.manager_id = m.id),
climb(id, cur, depth) AS (
  SELECT id, id, 0 FROM staff
  UNION ALL
  SELECT c.id, u.up, c.depth + 1 FROM climb c JOIN up u ON u.id = c.cur WHERE u.up IS NOT NULL AND c.depth < 64),
tops AS (SELECT c.id, c.depth, c.cur AS top_id FROM climb c JOIN up u ON u.id = c.cur WHERE u.up IS NULL)
SELECT s.id, CAST(t.depth AS INTEGER) AS depth, t.top_id FROM staff s LEFT JOIN tops t ON s.id = t.id
"""


def staff_inherited_dept(spark: SparkSession, base: str) -> DataFrame:
    """Each staff member's department, inherited from the nearest manager that has one.

    Those who still wait look twice as far up in each round; people below a missing
    manager or in a cycle without a department never get one.
    """
    m = _managers(spark, base)
    found = nearest_above(m.select(F.col("id").alias("node"), "up", F.col("dept").alias("eff_dept")), "eff_dept")
    return m.join(found.select(F.col("node").alias("id"), "eff_dept", F.col("source").alias("source_id")), "id", "left").select("id", "dept", "eff_dept", "source_id")


STAFF_INHERITED_DEPT_SQL = """
WITH RECURSIVE m AS (
  SELECT s.id, s.dept, CASE WHEN k.id IS NOT NULL THEN s.manager_id END AS up FROM staff s LEFT JOIN staff k ON s.manager_id = k.id),
r(id, eff_dept, source_id) AS (
  SELECT id, dept, id FROM m WHERE dept IS NOT NULL
  UNION
  SELECT m.id, r.eff_dept, r.source_id FROM m JOIN r ON m.up = r.id WHERE m.dept IS NULL)
SELECT m.id, m.dept, r.eff_dept, r.source_id FROM m LEFT JOIN r ON m.id = r.id
"""


def staff_team_payroll(spark: SparkSession, base: str) -> DataFrame:
    """For everyone who leads a team: direct members, all members at any depth, own pay and the team's pay.

    People who manage each other in a cycle are all in each other's team. Each
    cycle becomes one node, and the rest is a forest whose subtrees are summed.
    Resent payments count once; payments to unknown people are left out.
    """
    shared_dir(spark)
    pay = _pay(spark, base).dropDuplicates(["pay_id"]).groupBy(F.col("emp_id").alias("id")).agg(F.sum("salary").alias("own_pay"))
    people = _managers(spark, base).select("id", "up").dropDuplicates(["id"]).join(pay, "id", "left").select("id", "up", F.coalesce("own_pay", F.lit(0.0)).alias("own_pay")).checkpoint()
    loops = cycles(people.select(F.col("id").alias("node"), "up")).checkpoint()
    grouped = people.join(loops.toDF("id", "cycle"), "id", "left").withColumn("node", F.coalesce("cycle", "id"))
    above = loops.toDF("up", "up_cycle")
    # A cycle is a top: the links within it are gone, and its members lead nowhere else.
    upward = grouped.join(above, "up", "left").withColumn("up", F.when(F.col("cycle").isNull(), F.coalesce("up_cycle", "up")))
    tree = upward.groupBy("node").agg(F.max("up").alias("up"), F.count("*").alias("people"), F.sum("own_pay").alias("pay"))
    sums = sums_below(tree, ["people", "pay"])
    direct = people.where("up is not null and up <> id").groupBy(F.col("up").alias("id")).agg(F.count("*").alias("direct"))
    teams = grouped.join(sums.drop("up"), "node").join(direct, "id", "left")
    peers_pay = F.when(F.col("people") > 1, F.col("pay") - F.col("own_pay")).otherwise(0.0)
    return teams.select(
        "id", F.coalesce("direct", F.lit(0)).alias("direct"), (F.col("people") - 1 + F.col("below_people")).alias("team"),
        "own_pay", (peers_pay + F.col("below_pay")).alias("team_pay"),
    ).where("team > 0")


STAFF_TEAM_PAYROLL_SQL = """
WITH RECURSIVE up AS (
  SELECT s.id, s.manager_id AS up FROM staff s JOIN staff m ON s.manager_id = m.id),
r(id, boss) AS (SELECT id, up FROM up UNION SELECT r.id, up.up FROM r JOIN up ON up.id = r.boss),
p AS (SELECT emp_id AS id, coalesce(sum(salary), 0) AS pay FROM (SELECT DISTINCT pay_id, emp_id, salary FROM payroll_events) GROUP BY emp_id)
SELECT r.boss AS id, count(*) FILTER (WHERE up.up = r.boss) AS direct, count(*) AS team,
       coalesce(any_value(o.pay), 0) AS own_pay, coalesce(sum(p.pay), 0) AS team_pay
FROM r JOIN up ON up.id = r.id LEFT JOIN p ON p.id = r.id LEFT JOIN p o ON o.id = r.boss WHERE r.id <> r.boss GROUP BY r.boss
"""


def payroll_reversal_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each reversal (negative salary) matched to the payment it reverses, or flagged as unmatched.

    The original is the same employee's latest earlier positive payment of the
    same amount (resent copies are one payment). It is an as-of join keyed by
    (employee, amount), so an employee with many payments is still split over
    time ranges.
    """
    pay = _pay(spark, base).where(F.col("salary").isNotNull()).select("pay_id", "emp_id", "salary", "ts").distinct()
    reversals = pay.where(F.col("salary") < 0).select(
        "pay_id", "emp_id", "ts", "salary", (-F.col("salary")).alias("amount"))
    originals = pay.where(F.col("salary") > 0).select(
        F.col("emp_id").alias("o_emp"), F.col("salary").alias("o_amount"), F.col("ts").alias("o_ts"),
        F.col("pay_id").alias("original_id"))
    j = asof_latest(reversals, originals, ["emp_id", "amount"], ["o_emp", "o_amount"], "ts", "o_ts",
                    ["original_id"], ["original_id"])
    return j.select("pay_id", "emp_id", "ts", "salary", "original_id", F.col("asof_time").alias("original_ts"),
                    F.col("original_id").isNotNull().alias("matched"))


PAYROLL_REVERSAL_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT pay_id, emp_id, salary, ts FROM payroll_events WHERE salary IS NOT NULL),
r AS (SELECT * FROM p WHERE salary < 0),
o AS (SELECT * FROM p WHERE salary > 0),
m AS (SELECT r.pay_id, arg_max(o.pay_id, (o.ts, o.pay_id)) AS original_id, max(o.ts) AS original_ts
      FROM r JOIN o ON o.emp_id = r.emp_id AND o.salary = -r.salary AND o.ts <= r.ts GROUP BY r.pay_id)
SELECT r.pay_id, r.emp_id, r.ts, r.salary, m.original_id, m.original_ts, m.original_id IS NOT NULL AS matched
FROM r LEFT JOIN m ON r.pay_id = m.pay_id
"""
