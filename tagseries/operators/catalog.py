"""Series catalog operators: registering series, resolving their tags and
checking which names exist.

The catalog has one row per series: its name and the tags it was created
with. Readings name their series; tags belong to the series, not to the
reading. Names always compare exactly: no trimming, case folding or Unicode
normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.functions.naming import location_name, series_name
from tagseries.operators.joins import DEFAULT_BROADCAST_ROWS, join_series_sized
from tagseries.spec import METER_SPEC, TableSpec


def first_reading_order(spec: TableSpec = METER_SPEC, time_col: str | None = None) -> Column:
    """Sort key of a series' first reading: earliest time, then each tag
    ascending with NULLs last (strings in binary order)."""
    parts: list[Column] = [F.col(time_col or spec.time)]
    for tag in spec.tag_names:
        parts += [F.col(tag).isNull(), F.col(tag)]
    return F.struct(*parts)


def first_tags(readings: DataFrame, spec: TableSpec = METER_SPEC, order: Column | None = None) -> DataFrame:
    """One row per series: the key and the tags of its first reading, plus
    ``first_ts`` and ``n_readings``.

    A ``min_by`` aggregation: it combines map-side, so a series holding a large
    share of the readings still sends one partial row per task to the shuffle.
    """
    k = spec.key
    tags = F.struct(*[F.col(t) for t in spec.tag_names], F.col(spec.time).alias("__ts"))
    chosen = F.min_by(tags, order if order is not None else first_reading_order(spec)).alias("__first")
    agg = readings.groupBy(k).agg(chosen, F.count(F.lit(1)).alias("n_readings"))
    return agg.select(
        k,
        *[F.col(f"__first.{t}").alias(t) for t in spec.tag_names],
        F.col("__first.__ts").alias("first_ts"),
        "n_readings",
    )


def register_new_series(
    batch: DataFrame,
    catalog: DataFrame,
    spec: TableSpec = METER_SPEC,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The series of ``batch`` that ``catalog`` lacks, each with one set of
    tags: those of its first reading (earliest time, then smallest tags, NULLs
    last). Columns: key, tags, ``first_ts``, ``n_readings``.

    The batch is aggregated per series first, so the anti join runs between two
    series-sized tables.
    """
    per_series = first_tags(batch, spec)
    return join_series_sized(per_series, catalog.select(spec.key), spec.key, "left_anti", max_broadcast_rows)


def attach_tags(
    readings: DataFrame,
    catalog: DataFrame,
    spec: TableSpec = METER_SPEC,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Each reading with the tags its series holds in the catalog.

    Readings of series absent from the catalog are dropped; the reading's own
    tag columns, if any, are replaced (NULL where the catalog holds NULL).
    """
    k = spec.key
    own = [c for c in readings.columns if c not in spec.tag_names]
    tags = catalog.select(k, *spec.tag_names)
    joined = join_series_sized(readings.select(*own), tags, k, "inner", max_broadcast_rows)
    return joined.select(*[c for c in spec.reading_columns if c in own or c in spec.tag_names])


def series_exists_count(
    names: DataFrame,
    catalog: DataFrame,
    name_col: str = "tbname",
    spec: TableSpec = METER_SPEC,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """For each requested name, ``n_tables``: the number of catalog rows with
    exactly that name (0 for an unknown or NULL name). One row per request."""
    k = spec.key
    counts = catalog.groupBy(F.col(k).alias("__name")).agg(F.count(F.lit(1)).alias("__n"))
    joined = join_series_sized(
        names.withColumn("__name", F.col(name_col)), counts, "__name", "left", max_broadcast_rows
    )
    cols = [c for c in names.columns]
    return joined.select(*cols, F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_tables"))


def format_series_names(readings: DataFrame, id_col: str = "groupid") -> DataFrame:
    """Series name ('d' + id) and location text ('location' + id) for each
    distinct non-NULL integer id of ``readings``."""
    ids = readings.select(F.col(id_col).alias("groupid")).where(F.col("groupid").isNotNull()).distinct()
    return ids.select("groupid", series_name("groupid").alias("tbname"), location_name("groupid").alias("location"))


def tag_conflicts(
    readings: DataFrame,
    catalog: DataFrame,
    spec: TableSpec = METER_SPEC,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Readings whose tags differ from the tags their series was registered
    with, grouped by (key, tags as read).

    Tags compare NULL-safe and exactly (case, padding and Unicode form count).
    Columns: key, the reading's tags, ``catalog_<tag>`` for each tag,
    ``n_readings``, ``first_ts`` and ``last_ts``.
    """
    k, t = spec.key, spec.time
    cat = catalog.select(k, *[F.col(g).alias(f"catalog_{g}") for g in spec.tag_names])
    joined = join_series_sized(readings.select(k, t, *spec.tag_names), cat, k, "inner", max_broadcast_rows)
    same = F.lit(True)
    for g in spec.tag_names:
        same = same & F.col(g).eqNullSafe(F.col(f"catalog_{g}"))
    return (
        joined.where(~same)
        .groupBy(k, *spec.tag_names, *[f"catalog_{g}" for g in spec.tag_names])
        .agg(F.count(F.lit(1)).alias("n_readings"), F.min(t).alias("first_ts"), F.max(t).alias("last_ts"))
    )


def series_tag_history(readings: DataFrame, spec: TableSpec = METER_SPEC) -> DataFrame:
    """Each distinct tag set a series was seen with, NULL equal to NULL:
    ``first_ts``, ``last_ts`` and ``n_readings``. A series that returns to an earlier
    set still has one row for it, so the spans can overlap."""
    t = spec.time
    return readings.groupBy(spec.key, *spec.tag_names).agg(
        F.min(t).alias("first_ts"), F.max(t).alias("last_ts"), F.count(F.lit(1)).alias("n_readings")
    )


def duplicate_readings(readings: DataFrame, spec: TableSpec = METER_SPEC) -> DataFrame:
    """Series times that hold more than one reading.

    ``n_rows`` counts the readings at that (key, time); ``n_versions`` counts
    their distinct (measures, tags), NULL equal to NULL, so 1 means pure
    repeats. Two aggregations: exact repeats collapse map-side first, and the
    second runs on the much smaller set of distinct versions.
    """
    k, t = spec.key, spec.time
    payload = [*spec.measure_names, *spec.tag_names]
    versions = readings.groupBy(k, t, *payload).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy(k, t)
        .agg(F.sum("__n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


# DuckDB answers over the meters, meter_series and name_checks tables.
REGISTER_NEW_SERIES_SQL = """
WITH ranked AS (
  SELECT tbname, groupid, location, ts,
         row_number() OVER (PARTITION BY tbname ORDER BY ts, groupid NULLS LAST, location NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY tbname) AS n
  FROM meters)
SELECT tbname, groupid, location, ts AS first_ts, n AS n_readings
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM meter_series s WHERE s.tbname = r.tbname)
"""

ATTACH_TAGS_SQL = """
SELECT m.tbname, m.ts, m."current", m.voltage, m.phase, s.groupid, s.location
FROM meters m JOIN meter_series s ON m.tbname = s.tbname
"""

SERIES_EXISTS_COUNT_SQL = """
SELECT n.check_id, n.tbname, count(s.tbname) AS n_tables
FROM name_checks n LEFT JOIN meter_series s ON s.tbname = n.tbname
GROUP BY n.check_id, n.tbname
"""

FORMAT_SERIES_NAMES_SQL = """
SELECT DISTINCT groupid, 'd' || CAST(groupid AS VARCHAR) AS tbname, 'location' || CAST(groupid AS VARCHAR) AS location
FROM meters WHERE groupid IS NOT NULL
"""

TAG_CONFLICTS_SQL = """
SELECT m.tbname, m.groupid, m.location, s.groupid AS catalog_groupid, s.location AS catalog_location,
       count(*) AS n_readings, min(m.ts) AS first_ts, max(m.ts) AS last_ts
FROM meters m JOIN meter_series s ON m.tbname = s.tbname
WHERE m.groupid IS DISTINCT FROM s.groupid OR m.location IS DISTINCT FROM s.location
GROUP BY ALL
"""

DUPLICATE_READINGS_SQL = """
SELECT tbname, ts, count(*) AS n_rows,
       count(DISTINCT ("current", voltage, phase, groupid, location)) AS n_versions
FROM meters GROUP BY tbname, ts HAVING count(*) > 1
"""

SERIES_TAG_HISTORY_SQL = """
SELECT tbname, groupid, location, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings FROM meters GROUP BY ALL
"""
