"""How long sensors hold a temperature, weighing irregular readings by their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.weighted import WeightedMean
from tidewater.operators.scan import Agg, running
from tidewater.operators.user_aggregate import aggregate_by
from tidewater.operators.windows import us
from tidewater.session import written
from tidewater.sources.tables import read_table

DAY = us(24, "h")


def sensor_exposure_daily(spark: SparkSession, base: str, longest_us: int = us(1, "h")) -> DataFrame:
    """Per sensor and UTC day, the time covered by readings, their mean by time held, and the time above the threshold.

    A reading holds until the sensor's next one, at most an hour. Of readings at the
    same time the highest counts, so repeated and relayed copies change nothing.
    """
    valid = read_table(spark, base, "sensor_readings").where("flag = 1 and rowtime is not null and var2 is not null and not isnan(var2) and var2 <> -9999")
    readings = written(valid.groupBy("id", "rowtime").agg(F.max("var2").alias("var2")))
    ahead = running(readings, ["id"], [F.col("rowtime")], "rowtime", [Agg("next", "min", F.col("rowtime"))], frame="following", include_current=False)
    begin, end = F.col("begin"), F.col("end")
    held = ahead.withColumn("begin", F.unix_micros("rowtime")).withColumn("end", F.least(begin + longest_us, F.unix_micros("next")))
    midnight = (F.floor(begin / DAY) + 1) * DAY
    piece = lambda start, stop: F.struct(F.floor(start / DAY).alias("day"), (stop - start).alias("held"))
    pieces = F.array(piece(begin, F.least(end, midnight)), piece(midnight, F.greatest(end, midnight)))
    by_day = held.select("id", "var2", F.explode(pieces).alias("piece")).select("id", "var2", "piece.*").where("held > 0")
    limits = read_table(spark, base, "sensor_sites").select("id", F.when(~F.isnan("threshold"), F.col("threshold")).alias("threshold"))
    rows = written(by_day.join(limits, "id", "left"))
    means = aggregate_by(rows, ["id", "day"], ["var2", "held"], WeightedMean())
    above = rows.groupBy("id", "day").agg(F.sum(F.when(F.col("threshold").isNotNull(), F.when(F.col("var2") > F.col("threshold"), F.col("held")).otherwise(0))).alias("above"))
    return means.join(above, ["id", "day"]).select("id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), (F.col("weight") / 1e6).alias("held_s"), F.col("mean").alias("mean_var2"), (F.col("above") / 1e6).alias("above_s"))


SENSOR_EXPOSURE_DAILY_SQL = """
WITH r AS (SELECT id, epoch_us(rowtime) AS b, max(var2) AS v FROM sensor_readings
           WHERE flag = 1 AND rowtime IS NOT NULL AND var2 IS NOT NULL AND NOT isnan(var2) AND var2 <> -9999 GROUP BY ALL),
h AS (SELECT *, least(b + 3600000000, lead(b) OVER (PARTITION BY id ORDER BY b)) AS e, (b // 86400000000 + 1) * 86400000000 AS m FROM r),
p AS (SELECT id, v, b // 86400000000 AS d, least(e, m) - b AS held FROM h UNION ALL SELECT id, v, m // 86400000000, e - m FROM h WHERE e > m)
SELECT p.id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, sum(held) / 1e6 AS held_s, sum(v * held) / sum(held) AS mean_var2,
       CASE WHEN any_value(t.threshold) IS NOT NULL AND NOT isnan(any_value(t.threshold)) THEN sum(CASE WHEN v > t.threshold THEN held ELSE 0 END) / 1e6 END AS above_s
FROM p LEFT JOIN sensor_sites t ON t.id = p.id GROUP BY p.id, d
"""
