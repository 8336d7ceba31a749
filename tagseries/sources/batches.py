"""Validation and ingest of raw insert batches.

A raw batch is one batched insert statement: rows of text, each naming its
series and carrying tags and measures. A batch is written whole or not at
all: one invalid row quarantines the batch. Redelivered copies of a batch
count once.

Validity of a row, first failing rule wins (numeric texts are trimmed of
spaces and tabs; the series name and location are taken as given):

* ``missing_tbname``    -- the name is NULL or empty;
* ``missing_ts``        -- the time is NULL or blank;
* ``bad_ts``            -- the time is not a base-10 integer (epoch ms) in the years 1 to 9999;
* ``bad_number``        -- a non-blank current or phase is not a decimal
                           (sign, digits, optional fraction), or a non-blank
                           voltage or groupid is not an integer of its range;
* ``location_too_long`` -- the location exceeds the declared maximum.

All of it is column expressions and aggregations that combine map-side:
rows are deduplicated, each batch gets a verdict, and the verdict is joined
back to the rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagseries.functions.naming import epoch_millis_to_ts, utc_day
from tagseries.operators.catalog import first_tags
from tagseries.operators.joins import DEFAULT_BROADCAST_ROWS, join_series_sized
from tagseries.session import dynamic_partition_overwrite, ensure_folder
from tagseries.sources.series_table import DAY, WRITE_ID, append_readings, clear_partition, written_days
from tagseries.spec import METER_SPEC, TableSpec

BATCH = "batch_id"
ROW = "row_no"
SENT = "sent_at"
# Ends the write ids that recovered readings are stored under.
RECOVERED = "-recovered"

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _trimmed(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(" \t"))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (_trimmed(c) == F.lit(""))


def _bad_integer(c: str, type_name: str) -> Column:
    t = _trimmed(c)
    return ~_blank(c) & (~t.rlike(INTEGER_TEXT) | t.try_cast(type_name).isNull())


def _bad_decimal(c: str) -> Column:
    return ~_blank(c) & ~_trimmed(c).rlike(DECIMAL_TEXT)


def _number(c: str, type_name: str) -> Column:
    return F.when(_blank(c), F.lit(None).cast(type_name)).otherwise(_trimmed(c).try_cast(type_name))


def reject_reason(spec: TableSpec = METER_SPEC, max_location: int | None = None) -> Column:
    """The first rule a raw row breaks, or NULL for a valid row."""
    limit = max_location if max_location is not None else dict(spec.max_text).get("location", 24)
    ts = _trimmed(spec.time)
    ms = ts.try_cast("bigint")
    return (
        F.when(F.col(spec.key).isNull() | (F.col(spec.key) == F.lit("")), F.lit("missing_tbname"))
        .when(_blank(spec.time), F.lit("missing_ts"))
        .when(~ts.rlike(INTEGER_TEXT) | epoch_millis_to_ts(ms).isNull(), F.lit("bad_ts"))
        .when(
            _bad_decimal("current")
            | _bad_decimal("phase")
            | _bad_integer("voltage", "int")
            | _bad_integer("groupid", "int"),
            F.lit("bad_number"),
        )
        .when(F.char_length(F.col("location")) > F.lit(limit), F.lit("location_too_long"))
    )


def classify_batches(
    raw: DataFrame, spec: TableSpec = METER_SPEC, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Each distinct (batch_id, row_no) with its ``reason`` (NULL when valid)
    and ``batch_ok``: whether every row of its batch is valid.

    Redelivered copies of a row are identical, so ``distinct`` removes them;
    it combines map-side, so even a row delivered very many times costs one
    row per task in the shuffle. The verdict per batch is an aggregation too,
    so no batch, however large, is gathered into one task; it is joined back
    as a broadcast when a bounded count shows it small.
    """
    rows = raw.distinct().withColumn("reason", reject_reason(spec))
    verdict = raw.groupBy(BATCH).agg(
        (F.max(reject_reason(spec).isNotNull().cast("int")) == F.lit(0)).alias("batch_ok")
    )
    return join_series_sized(rows, verdict, BATCH, "inner", max_broadcast_rows)


def batch_rejects(raw: DataFrame, spec: TableSpec = METER_SPEC) -> DataFrame:
    """Quarantine: every row of each batch that holds an invalid row, with the
    reason it failed (NULL for the valid rows of such a batch)."""
    return classify_batches(raw, spec).where(~F.col("batch_ok")).select(BATCH, ROW, "reason")


def typed_rows(classified: DataFrame, spec: TableSpec = METER_SPEC) -> DataFrame:
    """Rows of valid batches, typed: time from epoch milliseconds, decimals as
    the nearest float, integers as int, blank or NULL numbers as NULL. Keeps
    ``sent_at``, ``batch_id`` and ``row_no`` for ordering."""
    ok = classified.where(F.col("batch_ok"))
    return ok.select(
        F.col(spec.key),
        epoch_millis_to_ts(_trimmed(spec.time).try_cast("bigint")).alias(spec.time),
        _number("current", "float").alias("current"),
        _number("voltage", "int").alias("voltage"),
        _number("phase", "float").alias("phase"),
        _number("groupid", "int").alias("groupid"),
        F.col("location"),
        F.col(SENT),
        F.col(BATCH),
        F.col(ROW),
        *([F.col(HOME)] if HOME in classified.columns else []),
    )


def batch_first_order(spec: TableSpec = METER_SPEC) -> Column:
    """Order of rows across batches: arrival (sent_at, batch_id), then time
    and position in the batch."""
    return F.struct(F.col(SENT), F.col(BATCH), F.col(spec.time), F.col(ROW))


def ingested_readings(
    raw: DataFrame,
    catalog: DataFrame,
    spec: TableSpec = METER_SPEC,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The readings that ingesting ``raw`` writes, given a starting catalog.

    Rows of valid batches, typed, with the tags their series holds in the
    catalog, or, for a series the catalog lacks, the tags of its first row
    among valid batches (by sent_at, batch_id, ts, row_no).
    """
    rows = typed_rows(classify_batches(raw, spec), spec)
    known = catalog.select(spec.key, *[F.col(t).cast(spec.type_of(t)).alias(t) for t in spec.tag_names])
    new = join_series_sized(
        first_tags(rows, spec, batch_first_order(spec)).select(spec.key, *spec.tag_names),
        known.select(spec.key),
        spec.key,
        "left_anti",
        max_broadcast_rows,
    )
    tags = known.unionByName(new)
    own = [c for c in rows.columns if c not in spec.tag_names]
    joined = join_series_sized(rows.select(*own), tags, spec.key, "inner", max_broadcast_rows)
    return joined.select(*spec.reading_columns)


# Batch ids per ledger partition. A write reads only the partitions of its
# own ids, as long as they are at most MAX_PRUNED_BUCKETS.
LEDGER_BUCKET = 1 << 16
MAX_PRUNED_BUCKETS = 10_000
# The write that holds a batch's readings: the first one that saw a row of it.
HOME = "home"
RAW_BATCH_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.LongType()),
        T.StructField(ROW, T.IntegerType()),
        T.StructField(SENT, T.TimestampType()),
        T.StructField("tbname", T.StringType()),
        T.StructField("groupid", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("current", T.StringType()),
        T.StructField("voltage", T.StringType()),
        T.StructField("phase", T.StringType()),
    ]
)
LEDGER_PARTITIONS = ["id_bucket", HOME, "write_id"]
LEDGER_SCHEMA = T.StructType(
    [
        *RAW_BATCH_SCHEMA.fields,
        T.StructField("id_bucket", T.LongType()),
        T.StructField(HOME, T.StringType()),
        T.StructField("write_id", T.StringType()),
    ]
)


def _id_bucket() -> Column:
    return F.floor(F.col(BATCH) / F.lit(LEDGER_BUCKET)).cast("long")


def handled_rows(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Raw rows that an ingest has handled, each with the write that brought it
    (``write_id``) and the one that holds its batch's readings (``home``)."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _rows_of_same_batches(
    spark: SparkSession, raw: DataFrame, ledger_path: str, max_broadcast_rows: int
) -> DataFrame:
    """Handled rows of the batches in ``raw``. Only the ledger partitions of their
    ids are read when these are few."""
    ids = raw.select(BATCH).distinct().withColumn("id_bucket", _id_bucket())
    buckets = [r[0] for r in ids.select("id_bucket").distinct().limit(MAX_PRUNED_BUCKETS + 1).collect()]
    earlier = handled_rows(spark, ledger_path)
    if len(buckets) <= MAX_PRUNED_BUCKETS:
        earlier = earlier.where(F.col("id_bucket").isin(buckets))
    return join_series_sized(earlier, ids, [BATCH, "id_bucket"], "left_semi", max_broadcast_rows)


def _new_rows(
    spark: SparkSession, raw: DataFrame, ledger_path: str, write_id: str, max_broadcast_rows: int
) -> DataFrame:
    """Distinct rows of ``raw`` that no write has handled, with their ``home``."""
    earlier = _rows_of_same_batches(spark, raw, ledger_path, max_broadcast_rows)
    rows = raw.select(*RAW_BATCH_SCHEMA.names).distinct()
    if earlier.isEmpty():
        return rows.withColumn(HOME, F.lit(write_id))
    rows = join_series_sized(rows, earlier.select(BATCH, ROW), [BATCH, ROW], "left_anti", max_broadcast_rows)
    homes = earlier.groupBy(BATCH).agg(F.min(HOME).alias(HOME))
    rows = join_series_sized(rows, homes, BATCH, "left", max_broadcast_rows)
    return rows.withColumn(HOME, F.coalesce(HOME, F.lit(write_id)))


def ingest_batches(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    write_id: str,
    quarantine_path: str | None = None,
    ledger_path: str | None = None,
    spec: TableSpec = METER_SPEC,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> None:
    """Validate raw batches and append the readings of valid ones to series
    table ``table``, registering new series first.

    Rejected batches go to ``quarantine_path`` (Parquet, partitioned by
    ``write_id``) with their reasons. A write that failed midway is re-run under
    the same ``write_id`` and replaces its own partial output.

    With ``ledger_path``, the raw rows handled are kept there. Rows delivered again
    are skipped, and a finished write that is started again does nothing. When
    further rows of a batch arrive in a later write, the whole batch is judged
    again: its readings join the earlier ones, or, if a new row is invalid, these
    leave the table and the batch goes to quarantine. Series that it registered
    stay registered.
    """
    if not ledger_path:
        _write_batches(spark, raw.withColumn(HOME, F.lit(write_id)), table, write_id, quarantine_path, spec, max_broadcast_rows)
        return
    ensure_folder(spark, ledger_path, LEDGER_SCHEMA, LEDGER_PARTITIONS)
    if not handled_rows(spark, ledger_path).where(F.col("write_id") == write_id).isEmpty():
        return
    new = _new_rows(spark, raw, ledger_path, write_id, max_broadcast_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        homes = [r[0] for r in new.select(HOME).distinct().collect()]
        if not homes:
            return
        reopened = [home for home in homes if home != write_id]
        rows = new
        if reopened:
            # Readings are replaced write by write, so all rows of these come along.
            earlier = handled_rows(spark, ledger_path).where(F.col(HOME).isin(reopened))
            rows = new.unionByName(earlier.select(*new.columns))
        _write_batches(spark, rows, table, write_id, quarantine_path, spec, max_broadcast_rows, reopened)
        handled = new.select(*RAW_BATCH_SCHEMA.names, _id_bucket().alias("id_bucket"), HOME, F.lit(write_id).alias("write_id"))
        with dynamic_partition_overwrite(spark):
            handled.write.mode("overwrite").partitionBy(*LEDGER_PARTITIONS).parquet(ledger_path)
    finally:
        new.unpersist()


def _write_batches(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    write_id: str,
    quarantine_path: str | None,
    spec: TableSpec,
    max_broadcast_rows: int,
    reopened: Sequence[str] = (),
) -> None:
    """Write readings and rejects of ``rows``, each under its ``home``, in place of
    what the ``reopened`` writes hold."""
    classified = classify_batches(rows, spec, max_broadcast_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            rejects = classified.where(~F.col("batch_ok")).select(BATCH, ROW, "reason", F.col(HOME).alias("write_id"))
            with dynamic_partition_overwrite(spark):
                rejects.write.mode("overwrite").partitionBy("write_id").parquet(quarantine_path)
        typed = typed_rows(classified, spec)
        _replace_readings(spark, table, typed, write_id, reopened, spec, max_broadcast_rows)
    finally:
        classified.unpersist()


def _replace_readings(
    spark: SparkSession,
    table: str,
    typed: DataFrame,
    write_id: str,
    replaced: Sequence[str],
    spec: TableSpec,
    max_broadcast_rows: int,
) -> None:
    """Store typed rows under their ``home``. Days on which a replaced write has no
    readings any more are cleared."""
    gone = written_days(spark, table, list(replaced)) if replaced else set()
    if gone:
        left = typed.where(F.col(HOME).isin(list(replaced))).select(utc_day(spec.time), HOME).distinct()
        gone -= {tuple(row) for row in left.collect()}
    append_readings(
        spark, table, typed, write_id, spec, max_broadcast_rows, first_order=batch_first_order(spec), held_by=HOME
    )
    for day, home in sorted(gone):
        clear_partition(spark, table, {DAY: day, WRITE_ID: home})


def recover_rejected_batches(
    spark: SparkSession,
    table: str,
    quarantine_path: str,
    ledger_path: str,
    spec: TableSpec = METER_SPEC,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> None:
    """Append the valid rows of rejected batches to ``table``; only the faulty ones
    stay in quarantine.

    Series that the catalog lacks are registered with the tags of their first
    recovered row. Recovered readings of a write are stored under its id and
    ``-recovered``, and leave the quarantine once they are stored. So a recovery that
    failed can be started again, and one that finished finds nothing more to do.
    """
    quarantine = spark.read.parquet(quarantine_path).withColumn("write_id", F.col("write_id").cast("string"))
    homes = [r[0] for r in quarantine.where("reason is null").select("write_id").distinct().collect()]
    if not homes:
        return
    handled = handled_rows(spark, ledger_path).where(F.col(HOME).isin(homes))
    judged = classify_batches(handled.select(*RAW_BATCH_SCHEMA.names, HOME), spec, max_broadcast_rows)
    judged = judged.where(~F.col("batch_ok")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = judged.where("reason is null").withColumns({"batch_ok": F.lit(True), HOME: F.concat(HOME, F.lit(RECOVERED))})
        # Registrations of an earlier attempt count, so each attempt has its own id.
        attempt = f"recovery-{uuid.uuid4().hex[:12]}"
        stored = [home + RECOVERED for home in homes]
        _replace_readings(spark, table, typed_rows(valid, spec), attempt, stored, spec, max_broadcast_rows)
        faulty = judged.where("reason is not null").select(BATCH, ROW, "reason", F.col(HOME).alias("write_id"))
        with dynamic_partition_overwrite(spark):
            faulty.write.mode("overwrite").partitionBy("write_id").parquet(quarantine_path)
    finally:
        judged.unpersist()


def recovered_readings(spark: SparkSession, table: str, spec: TableSpec = METER_SPEC) -> DataFrame:
    """The readings of ``table`` that came from rejected batches."""
    return spark.table(table).where(F.col(WRITE_ID).endswith(RECOVERED)).select(*spec.reading_columns)


# DuckDB answers over meter_batches and meter_series: the validity rules,
# batch rejection and tag resolution stated as SQL.
CLASSIFIED_BATCHES_SQL = r"""
WITH d AS (SELECT DISTINCT ON (batch_id, row_no) * FROM meter_batches),
c AS (
  SELECT *, CASE
    WHEN tbname IS NULL OR tbname = '' THEN 'missing_tbname'
    WHEN ts IS NULL OR trim(ts, ' ' || chr(9)) = '' THEN 'missing_ts'
    WHEN NOT regexp_full_match(trim(ts, ' ' || chr(9)), '[+-]?[0-9]+') OR TRY_CAST(trim(ts, ' ' || chr(9)) AS BIGINT) IS NULL
      THEN 'bad_ts'
    WHEN (trim("current", ' ' || chr(9)) <> '' AND NOT regexp_full_match(trim("current", ' ' || chr(9)), '[+-]?[0-9]+([.][0-9]+)?'))
      OR (trim(phase, ' ' || chr(9)) <> '' AND NOT regexp_full_match(trim(phase, ' ' || chr(9)), '[+-]?[0-9]+([.][0-9]+)?'))
      OR (trim(voltage, ' ' || chr(9)) <> '' AND (NOT regexp_full_match(trim(voltage, ' ' || chr(9)), '[+-]?[0-9]+')
                                          OR TRY_CAST(trim(voltage, ' ' || chr(9)) AS INTEGER) IS NULL))
      OR (trim(groupid, ' ' || chr(9)) <> '' AND (NOT regexp_full_match(trim(groupid, ' ' || chr(9)), '[+-]?[0-9]+')
                                          OR TRY_CAST(trim(groupid, ' ' || chr(9)) AS INTEGER) IS NULL))
      THEN 'bad_number'
    WHEN length(location) > 24 THEN 'location_too_long'
  END AS reason
  FROM d)
SELECT *, bool_and(reason IS NULL) OVER (PARTITION BY batch_id) AS batch_ok FROM c
"""

BATCH_REJECTS_SQL = "SELECT batch_id, row_no, reason FROM (" + CLASSIFIED_BATCHES_SQL + ") WHERE NOT batch_ok"

_INGESTED_TEMPLATE = r"""
WITH v AS (
  SELECT tbname, sent_at, batch_id, row_no,
         epoch_ms(CAST(trim(ts, ' ' || chr(9)) AS BIGINT)) AS ts,
         TRY_CAST(nullif(trim("current", ' ' || chr(9)), '') AS FLOAT) AS "current",
         TRY_CAST(nullif(trim(voltage, ' ' || chr(9)), '') AS INTEGER) AS voltage,
         TRY_CAST(nullif(trim(phase, ' ' || chr(9)), '') AS FLOAT) AS phase,
         TRY_CAST(nullif(trim(groupid, ' ' || chr(9)), '') AS INTEGER) AS groupid,
         location
  FROM (""" + CLASSIFIED_BATCHES_SQL + r""") WHERE batch_ok),
firsts AS (
  SELECT tbname, groupid, location FROM (
    SELECT *, row_number() OVER (PARTITION BY tbname ORDER BY sent_at, batch_id, ts, row_no) AS rn FROM v)
  WHERE rn = 1 AND tbname NOT IN (SELECT tbname FROM {catalog})),
tags AS (SELECT tbname, groupid, location FROM {catalog} UNION ALL SELECT * FROM firsts)
SELECT v.tbname, v.ts, v."current", v.voltage, v.phase, t.groupid, t.location
FROM v JOIN tags t USING (tbname)
"""


def ingested_readings_sql(catalog: str = "meter_series") -> str:
    """Readings an ingest of ``meter_batches`` writes, as DuckDB SQL, given
    the starting catalog ``catalog`` (a table or parenthesised query)."""
    return _INGESTED_TEMPLATE.replace("{catalog}", catalog)


INGESTED_READINGS_SQL = ingested_readings_sql()

# Valid rows of rejected batches, with the tags their series has after the ingest.
RECOVERED_READINGS_SQL = f"""
WITH c AS ({CLASSIFIED_BATCHES_SQL}),
known AS (
  SELECT tbname, groupid, location FROM meter_series
  UNION ALL
  SELECT DISTINCT tbname, groupid, location FROM ({INGESTED_READINGS_SQL}) WHERE tbname NOT IN (SELECT tbname FROM meter_series)),
v AS (
  SELECT tbname, sent_at, batch_id, row_no, epoch_ms(CAST(trim(ts, ' ' || chr(9)) AS BIGINT)) AS ts,
         TRY_CAST(nullif(trim("current", ' ' || chr(9)), '') AS FLOAT) AS "current",
         TRY_CAST(nullif(trim(voltage, ' ' || chr(9)), '') AS INTEGER) AS voltage,
         TRY_CAST(nullif(trim(phase, ' ' || chr(9)), '') AS FLOAT) AS phase,
         TRY_CAST(nullif(trim(groupid, ' ' || chr(9)), '') AS INTEGER) AS groupid, location
  FROM c WHERE NOT batch_ok AND reason IS NULL),
firsts AS (
  SELECT DISTINCT ON (tbname) tbname, groupid, location FROM v
  WHERE tbname NOT IN (SELECT tbname FROM known) ORDER BY tbname, sent_at, batch_id, ts, row_no),
tags AS (SELECT * FROM known UNION ALL SELECT * FROM firsts)
SELECT v.tbname, v.ts, v."current", v.voltage, v.phase, t.groupid, t.location FROM v JOIN tags t USING (tbname)
"""
