"""Click-log jobs: parse, filter through SQL, sessionize, explode url parameters, find funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, Agg, running, with_buckets
from tidewater.operators.windows import session_starts, us
from tidewater.session import written
from tidewater.sources.files import parse_clicks
from tidewater.sources.tables import read_table

CLICK_FOLDER = "clicklog/"


def clicks_and_rejects(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, base, "raw_file_lines").where(F.col("file_name").startswith(CLICK_FOLDER))
    return parse_clicks(lines)


def click_filter_to_csv(spark: SparkSession, base: str, user: str = "Marisol") -> DataFrame:
    """One user's parsed clicks, selected by a SQL query over a registered view.

    ``sinks.write_clicks_csv`` writes the result into a registered CSV table.
    """
    clicks, _ = clicks_and_rejects(spark, base)
    clicks.createOrReplaceTempView("clicks")
    return spark.sql(
        "SELECT user, cTime, url, file_name, line_no FROM clicks WHERE user = :user", args={"user": user}
    )


_PARSED_CLICKS_SQL = """
WITH p AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM raw_file_lines WHERE starts_with(file_name, 'clicklog/')),
c AS (SELECT f[1] AS user, (try_strptime(trim(f[2]), '%d/%m/%Y %H:%M:%S') AT TIME ZONE 'UTC') AS cTime, trim(f[3]) AS url, f[3] AS raw_url,
             file_name, line_no FROM p WHERE len(f) = 3)
SELECT user, cTime, url, file_name, line_no FROM c WHERE length(user) > 0 AND cTime IS NOT NULL AND length(raw_url) > 0
"""

CLICK_FILTER_TO_CSV_SQL = f"SELECT * FROM ({_PARSED_CLICKS_SQL}) WHERE user = 'Marisol'"


def click_sessionization(spark: SparkSession, base: str, gap_us: int = us(30, "min")) -> DataFrame:
    """Each user's clicks split into sessions at gaps over 30 minutes, with a summary per session."""
    clicks, _ = clicks_and_rejects(spark, base)
    labelled = session_starts(clicks, ["user"], "cTime", F.lit(gap_us).cast("long"))
    ordered = F.struct("cTime", "file_name", "line_no", "url")
    agg = labelled.groupBy("user", "session_start").agg(
        F.timestamp_micros(F.max(F.unix_micros("cTime")) + F.lit(gap_us).cast("long")).alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("url").alias("distinct_urls"),
        F.min(ordered).alias("_first"),
        F.max(ordered).alias("_last"),
    )
    return agg.select("user", "session_start", "session_end", "clicks", "distinct_urls",
                      F.col("_first.url").alias("first_url"), F.col("_last.url").alias("last_url"))


CLICK_SESSIONIZATION_SQL = f"""
WITH c AS ({_PARSED_CLICKS_SQL}),
g AS (SELECT *, CASE WHEN lag(cTime) OVER w IS NULL OR epoch_us(cTime) - epoch_us(lag(cTime) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS st FROM c WINDOW w AS (PARTITION BY user ORDER BY cTime, file_name, line_no)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user ORDER BY cTime, file_name, line_no) AS sn FROM g)
SELECT user, min(cTime) AS session_start, (make_timestamp(max(epoch_us(cTime)) + 1800000000) AT TIME ZONE 'UTC') AS session_end,
       count(*) AS clicks, count(DISTINCT url) AS distinct_urls,
       arg_min(url, (cTime, file_name, line_no)) AS first_url, arg_max(url, (cTime, file_name, line_no)) AS last_url
FROM s GROUP BY user, sn
"""


def click_url_params(spark: SparkSession, base: str) -> DataFrame:
    """Each parsed click joined to the query parameters of its url, one row per parameter (a lateral explode)."""
    clicks, _ = clicks_and_rejects(spark, base)
    with_query = clicks.where(F.instr("url", "?") > 0).withColumn(
        "_q", F.expr("substring(url, instr(url, '?') + 1)")
    )
    pieces = with_query.select("file_name", "line_no", "user",
                               F.posexplode(F.split(F.col("_q"), "&", -1)).alias("pos", "_p"))
    pieces = pieces.where(F.col("_p") != "")
    has_eq = F.instr("_p", "=") > 0
    return pieces.select(
        "file_name", "line_no", "user", "pos",
        F.when(has_eq, F.substring_index("_p", "=", 1)).otherwise(F.col("_p")).alias("param"),
        F.when(has_eq, F.expr("substring(_p, instr(_p, '=') + 1)")).alias("value"),
    )


CLICK_URL_PARAMS_SQL = f"""
WITH c AS ({_PARSED_CLICKS_SQL}),
q AS (SELECT file_name, line_no, user, string_split(substr(url, strpos(url, '?') + 1), '&') AS ps FROM c WHERE strpos(url, '?') > 0),
e AS (SELECT file_name, line_no, user, CAST(generate_subscripts(ps, 1) - 1 AS INTEGER) AS pos, unnest(ps) AS p FROM q)
SELECT file_name, line_no, user, pos,
       CASE WHEN strpos(p, '=') > 0 THEN substr(p, 1, strpos(p, '=') - 1) ELSE p END AS param,
       CASE WHEN strpos(p, '=') > 0 THEN substr(p, strpos(p, '=') + 1) END AS value
FROM e WHERE p <> ''
"""


def click_funnel_pattern(spark: SparkSession, base: str, within_us: int = us(30, "min")) -> DataFrame:
    """Per user: a home-page visit, the first later product view, then the first cart visit after it, within 30 minutes.

    Two "next matching click" scans per user (each splits a hot user over
    time ranges); every home visit starts its own attempt.
    """
    clicks, _ = clicks_and_rejects(spark, base)
    ref = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    staged = with_buckets(clicks.withColumn("ref", ref), "cTime")
    order = [F.col("cTime"), F.col("file_name"), F.col("line_no")]

    def later(df, name, cond, *payload):
        keys = [o.alias(f"_o{i}") for i, o in enumerate(order)]
        value = F.when(cond, F.struct(*keys, *[F.col(p).alias(p) for p in payload]))
        return running(df, ["user"], order, "cTime", [Agg(name, "min", value)], frame="following", include_current=False)

    with_cart = later(staged, "_next_cart", F.col("url") == "./cart", "ref", "cTime")
    with_prod = later(written(with_cart), "_next_prod", F.col("url").startswith("./prod?"), "ref", "cTime", "_next_cart")
    a = with_prod.where(F.col("url") == "./home").drop(BUCKET)
    limit = F.unix_micros("cTime") + F.lit(within_us).cast("long")
    b, c = F.col("_next_prod"), F.col("_next_prod._next_cart")
    matched = a.where(
        b.isNotNull() & c.isNotNull()
        & (F.unix_micros(b["cTime"]) <= limit) & (F.unix_micros(c["cTime"]) <= limit)
    )
    return matched.select(
        "user", F.col("ref").alias("a_ref"), b["ref"].alias("b_ref"), c["ref"].alias("c_ref"),
        F.col("cTime").alias("a_time"), c["cTime"].alias("c_time"),
    )


CLICK_FUNNEL_PATTERN_SQL = f"""
WITH c AS (SELECT *, file_name || ':' || CAST(line_no AS VARCHAR) AS ref,
                  row_number() OVER (PARTITION BY user ORDER BY cTime, file_name, line_no) AS k
           FROM ({_PARSED_CLICKS_SQL})),
b AS (SELECT a.user, a.ref AS a_ref, a.cTime AS a_time, a.k AS ak,
             (SELECT min(k) FROM c x WHERE x.user = a.user AND x.k > a.k AND starts_with(x.url, './prod?')) AS bk
      FROM c a WHERE a.url = './home'),
bc AS (SELECT b.*, (SELECT min(k) FROM c x WHERE x.user = b.user AND x.k > b.bk AND x.url = './cart') AS ck FROM b WHERE bk IS NOT NULL)
SELECT bc.user, bc.a_ref, cb.ref AS b_ref, cc.ref AS c_ref, bc.a_time, cc.cTime AS c_time
FROM bc JOIN c cb ON cb.user = bc.user AND cb.k = bc.bk JOIN c cc ON cc.user = bc.user AND cc.k = bc.ck
WHERE epoch_us(cb.cTime) <= epoch_us(bc.a_time) + 1800000000 AND epoch_us(cc.cTime) <= epoch_us(bc.a_time) + 1800000000
"""


def product_order_attribution(spark: SparkSession, base: str, within_us: int = us(24, "h")) -> DataFrame:
    """Per product: page views, and the checkouts credited to the last view before them, if at most 24 hours older.

    Views that came from a mail link, and their orders, are also counted on their own.
    One ordered scan over views and checkouts carries each user's last view, so a busy
    user is spread over time ranges.
    """
    clicks, _ = clicks_and_rejects(spark, base)
    pieces = F.split(F.expr("substring(url, instr(url, '?') + 1)"), "&", -1)
    first_id = F.get(F.filter(pieces, lambda p: (p == "id") | p.startswith("id=")), F.lit(0))
    product = F.when(F.col("url").startswith("./prod?") & (F.length(first_id) > 3), F.substring(first_id, F.lit(4), F.length(first_id)))
    told = clicks.select("user", "cTime", "file_name", "line_no", product.alias("product"), F.array_contains(pieces, "ref=mail").alias("mail"), (F.col("url") == "./checkout").alias("is_order"))
    order = [F.col("cTime"), F.col("file_name"), F.col("line_no")]
    view = F.when(F.col("product").isNotNull(), F.struct(*order, "product", "mail"))
    seen = running(told.where("product is not null or is_order"), ["user"], order, "cTime", [Agg("_view", "max", view)])
    recent = F.unix_micros("cTime") - F.unix_micros("_view.cTime") <= F.lit(within_us).cast("long")
    return seen.where(recent).groupBy("_view.product").agg(
        F.count_if(~F.col("is_order")).alias("views"), F.count_if(~F.col("is_order") & F.col("_view.mail")).alias("mail_views"),
        F.count_if("is_order").alias("orders"), F.count_if(F.col("is_order") & F.col("_view.mail")).alias("mail_orders"))


PRODUCT_ORDER_ATTRIBUTION_SQL = f"""
WITH c AS ({_PARSED_CLICKS_SQL}),
p AS (SELECT *, string_split(substr(url, strpos(url, '?') + 1), '&') AS ps FROM c),
i AS (SELECT *, CASE WHEN starts_with(url, './prod?') THEN nullif(substr(list_filter(ps, lambda x: x = 'id' OR starts_with(x, 'id='))[1], 4), '') END AS product FROM p),
v AS (SELECT user, cTime, file_name, line_no, product, list_contains(ps, 'ref=mail') AS mail FROM i WHERE product IS NOT NULL),
o AS (SELECT i.user, i.cTime, (SELECT max((v.cTime, v.file_name, v.line_no, v.product, v.mail)) FROM v
              WHERE v.user = i.user AND (v.cTime, v.file_name, v.line_no) < (i.cTime, i.file_name, i.line_no)) AS seen
      FROM i WHERE url = './checkout'),
e AS (SELECT product, mail, 1 AS view, 0 AS buy FROM v UNION ALL
      SELECT seen[4], seen[5], 0, 1 FROM o WHERE seen IS NOT NULL AND cTime <= seen[1] + INTERVAL 24 HOURS)
SELECT product, count_if(view = 1) AS views, count_if(view = 1 AND mail) AS mail_views, count_if(buy = 1) AS orders, count_if(buy = 1 AND mail) AS mail_orders
FROM e GROUP BY product
"""
