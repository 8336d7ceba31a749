"""Energy per series and UTC day, from current and voltage over time.

The load between two readings changes linearly, also across long gaps and midnight.
Each day's readings are summed up on their own. What lies between the last reading
of a day and the next one needs only the first and last reading of each day. So a
busy series is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagseries.spec import METER_SPEC, TableSpec

DAY = 86_400_000_000
HOUR = 3_600_000_000


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def daily_energy(readings: DataFrame, spec: TableSpec = METER_SPEC) -> DataFrame:
    """``watt_hours`` of each series and UTC ``day`` between its first and last time.

    Readings whose current or voltage is missing or not finite don't count. The load
    at a time is the mean of current * voltage over the different pairs there, so
    repeated readings change nothing. ``n_times`` counts the day's times, 0 if all of
    it lies in a gap. A series with a single time has no energy.
    """
    k = spec.key
    rows = readings.select(k, F.unix_micros(F.col(spec.time).cast("timestamp")).alias("t"), F.col("current").cast("double"), F.col("voltage").cast("double"))
    rows = rows.where(F.col("t").isNotNull() & _finite("current") & _finite("voltage")).distinct()
    loads = rows.groupBy(k, "t").agg(F.avg(F.col("current") * F.col("voltage")).alias("load"))
    loads = loads.withColumn("day", F.floor(F.col("t") / DAY))

    following = Window.partitionBy(k, "day").orderBy("t")
    area = (F.lead("t").over(following) - F.col("t")) * (F.lead("load").over(following) + F.col("load")) / 2
    point = F.struct("t", "load")
    days = loads.withColumn("area", area).groupBy(k, "day")
    days = days.agg(F.coalesce(F.sum("area"), F.lit(0.0)).alias("area"), F.count("*").alias("n"), F.min(point).alias("first"), F.max(point).alias("last"))

    later = Window.partitionBy(k).orderBy("day")
    days = days.withColumns({"next": F.lead("first").over(later), "until": F.coalesce(F.lead("day").over(later), "day")})
    parts = days.select("*", F.explode(F.sequence("day", "until")).alias("part"))
    # The stretch of the gap after the day's last reading that lies in ``part``.
    start, end = F.greatest("last.t", F.col("part") * DAY), F.least("next.t", (F.col("part") + 1) * DAY)
    slope = (F.col("next.load") - F.col("last.load")) / (F.col("next.t") - F.col("last.t"))
    middle = F.col("last.load") + slope * ((start - F.col("last.t")) + (end - F.col("last.t"))) / 2
    open_end, own = F.col("next").isNull(), F.col("part") == F.col("day")
    length = F.when(open_end, F.lit(0)).otherwise(end - start)
    parts = parts.select(
        k,
        "part",
        (F.when(open_end, F.lit(0.0)).otherwise(middle * length) + F.when(own, F.col("area")).otherwise(0.0)).alias("area"),
        (length + F.when(own, F.col("last.t") - F.col("first.t")).otherwise(0)).alias("length"),
        F.when(own, F.col("n")).otherwise(0).alias("n"),
    )
    found = parts.groupBy(k, "part").agg(F.sum("area").alias("area"), F.sum("length").alias("length"), F.sum("n").alias("n_times"))
    day = F.date_from_unix_date(F.col("part").cast("int")).alias("day")
    return found.where("length > 0").select(k, day, (F.col("area") / HOUR).alias("watt_hours"), "n_times")


DAILY_ENERGY_SQL = """
WITH loads AS (
  SELECT tbname, epoch_us(ts) AS t, avg(c * v) AS load
  FROM (SELECT DISTINCT tbname, ts, CAST("current" AS DOUBLE) AS c, CAST(voltage AS DOUBLE) AS v FROM meters)
  WHERE isfinite(c) AND isfinite(v) GROUP BY ALL),
pairs AS (SELECT *, lead(t) OVER w AS t2, lead(load) OVER w AS load2 FROM loads WINDOW w AS (PARTITION BY tbname ORDER BY t)),
days AS (
  SELECT *, unnest(range(t // 86400000000, t2 // 86400000000 + 1)) AS d FROM pairs WHERE t2 IS NOT NULL),
cut AS (SELECT *, greatest(t, d * 86400000000) AS a, least(t2, (d + 1) * 86400000000) AS b FROM days),
areas AS (
  SELECT tbname, d, sum((b - a) * (load + (load2 - load) * ((a - t) + (b - t)) / 2 / (t2 - t))) / 3.6e9 AS watt_hours
  FROM cut WHERE b > a GROUP BY ALL)
SELECT a.tbname, DATE '1970-01-01' + CAST(a.d AS INTEGER) AS day, watt_hours,
       (SELECT count(*) FROM loads l WHERE l.tbname = a.tbname AND l.t // 86400000000 = a.d) AS n_times
FROM areas a
"""
