"""Silence: times in which series, or whole groups of them, report nothing.

Two readings less than ``least`` apart enclose no silence, and readings within one
slot of that length are never further apart. So the first and the last time of each
series and slot hold all there is to know. Readings are reduced to these before
anything is shuffled or sorted, however many of them one series has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagseries.spec import METER_SPEC, TableSpec

DAY = timedelta(days=1)


def _silences(readings: DataFrame, least: timedelta, spec: TableSpec) -> DataFrame:
    """``from`` and ``until`` (microseconds; NULL if still silent) of each silence,
    and ``end``, the last reading of all."""
    length = least // timedelta(microseconds=1)
    if length < 1:
        raise ValueError("the least silence must be a microsecond or more")
    k = spec.key
    time = readings.select(k, F.unix_micros(F.col(spec.time).cast("timestamp")).alias("time")).where("time IS NOT NULL")
    slots = time.groupBy(k, F.floor(F.col("time") / length).alias("slot")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    end = slots.agg(F.max("last").alias("end"))
    later = F.lead("first").over(Window.partitionBy(k).orderBy("slot"))
    silences = slots.select(k, F.col("last").alias("from"), later.alias("until")).join(F.broadcast(end))
    return silences.where(F.coalesce("until", "end") - F.col("from") >= length)


def meter_outages(readings: DataFrame, catalog: DataFrame, least: timedelta = DAY, spec: TableSpec = METER_SPEC) -> DataFrame:
    """Every silence of ``least`` or longer, and series without any reading.

    ``silent_from`` is the time of a reading and ``silent_until`` that of the series'
    next later one. After a series' last reading, the silence lasts to the last
    reading of all, and ``silent_until`` is NULL. ``hours`` is its length. Series
    that only the ``catalog`` knows have one row of NULLs. Readings count even if
    all their measures are NULL; those without a time don't.
    """
    k = spec.key
    silences = _silences(readings, least, spec).select(
        k,
        F.timestamp_micros("from").alias("silent_from"),
        F.timestamp_micros("until").alias("silent_until"),
        ((F.coalesce("until", "end") - F.col("from")) / 3.6e9).alias("hours"),
    )
    reporting = readings.where(F.col(spec.time).isNotNull()).select(k).distinct()
    never = catalog.select(k).where(F.col(k).isNotNull()).distinct().join(reporting, k, "left_anti")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("silent_from", "timestamp"), ("silent_until", "timestamp"), ("hours", "double"))]
    return silences.unionByName(never.select(k, *nothing))


def group_outages(
    readings: DataFrame, catalog: DataFrame, least: timedelta = DAY, share: float = 0.5, group: str = "groupid", spec: TableSpec = METER_SPEC
) -> DataFrame:
    """Times in which at least ``share`` of a group's series are silent at once.

    A group has the series that the catalog puts there and that have readings. A
    silence lasts from one reading up to the next, as in ``meter_outages``. One row
    per unbroken time: ``outage_from``, ``outage_until`` (NULL if it lasts to the
    last reading of all), ``most_silent`` (the most series silent at once) and
    ``n_meters`` (the group's series).
    """
    k = spec.key
    members = catalog.where(F.col(group).isNotNull()).select(k, group).distinct()
    reporting = readings.where(F.col(spec.time).isNotNull()).select(k).distinct()
    sizes = members.join(reporting, k).groupBy(group).agg(F.count("*").alias("n_meters"))
    silences = _silences(readings, least, spec).join(members, k)

    # One row for each moment at which the number of silent series changes.
    edges = F.explode(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("change")),
        F.struct(F.coalesce("until", "end").alias("at"), F.when(F.col("until").isNull(), 0).otherwise(-1).alias("change")),
    ))
    moments = silences.select(group, "end", edges.alias("edge")).groupBy(group, "end", "edge.at").agg(F.sum("edge.change").alias("change"))
    in_order = Window.partitionBy(group).orderBy("at")
    silent = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    moments = moments.withColumn("silent", silent).join(sizes, group)
    moments = moments.withColumn("out", (F.col("silent") >= F.col("n_meters") * share) & (F.col("silent") > 0) & (F.col("at") < F.col("end")))
    begins = F.col("out") & ~F.coalesce(F.lag("out").over(in_order), F.lit(False))
    moments = moments.withColumn("until", F.lead("at").over(in_order)).withColumn("outage", F.sum(begins.cast("int")).over(in_order))
    found = moments.where("out").groupBy(group, "outage", "end", "n_meters")
    found = found.agg(F.min("at").alias("from"), F.max("until").alias("until"), F.max("silent").alias("most_silent"))
    return found.select(
        group,
        F.timestamp_micros("from").alias("outage_from"),
        F.timestamp_micros(F.when(F.col("until") < F.col("end"), F.col("until"))).alias("outage_until"),
        "most_silent",
        "n_meters",
    )


# The reports as DuckDB SQL over ``meters`` and ``meter_series``, by ordering all
# readings of each series.
_SILENCES_SQL = """
times AS (SELECT DISTINCT tbname, ts FROM meters WHERE ts IS NOT NULL),
ending AS (SELECT max(ts) AS last_ts FROM times),
gaps AS (SELECT tbname, ts, lead(ts) OVER (PARTITION BY tbname ORDER BY ts) AS later FROM times),
silences AS (SELECT gaps.*, last_ts FROM gaps, ending WHERE coalesce(later, last_ts) - ts >= INTERVAL 24 HOURS)"""
METER_OUTAGES_SQL = f"""
WITH {_SILENCES_SQL}
SELECT tbname, ts AS silent_from, later AS silent_until, (epoch_us(coalesce(later, last_ts)) - epoch_us(ts)) / 3.6e9 AS hours
FROM silences
UNION ALL SELECT DISTINCT tbname, NULL, NULL, NULL FROM meter_series s WHERE tbname IS NOT NULL AND NOT EXISTS (SELECT 1 FROM times t WHERE t.tbname = s.tbname)
"""
GROUP_OUTAGES_SQL = f"""
WITH {_SILENCES_SQL},
members AS (SELECT DISTINCT tbname, groupid FROM meter_series WHERE groupid IS NOT NULL AND tbname IN (SELECT tbname FROM times)),
sizes AS (SELECT groupid, count(*) AS n_meters FROM members GROUP BY ALL),
silent AS (SELECT groupid, ts, coalesce(later, last_ts) AS until FROM silences JOIN members USING (tbname)),
moments AS (SELECT DISTINCT groupid, ts AS moment FROM silent UNION SELECT groupid, until FROM silent),
counted AS (
  SELECT m.groupid, m.moment, lead(m.moment) OVER (PARTITION BY m.groupid ORDER BY m.moment) AS next_at,
         (SELECT count(*) FROM silent s WHERE s.groupid = m.groupid AND s.ts <= m.moment AND s.until > m.moment) AS n
  FROM moments m),
marked AS (SELECT *, n * 2 >= n_meters AND n > 0 AND next_at IS NOT NULL AS broken FROM counted JOIN sizes USING (groupid)),
runs AS (SELECT *, sum(CASE WHEN broken THEN 0 ELSE 1 END) OVER (PARTITION BY groupid ORDER BY moment) AS run FROM marked)
SELECT groupid, min(moment) AS outage_from, CASE WHEN max(next_at) < (SELECT last_ts FROM ending) THEN max(next_at) END AS outage_until,
       max(n) AS most_silent, n_meters
FROM runs WHERE broken GROUP BY groupid, run, n_meters
"""
