"""End-to-end jobs over a folder of meter tables.

Each job takes a session and the folder that holds the tables as Parquet
files (``meters``, ``meter_series``, ``meter_batches``, ``meter_messages``,
``consumer_offsets``, ``name_checks``) and returns its result as a
DataFrame. Jobs that write (tables, sinks, checkpoints) put their output in a
new folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagseries.functions import growth as growth_functions
from tagseries.functions import naming
from tagseries.operators import catalog, energy, forecast, growth, outliers, silence
from tagseries.session import new_run_dir
from tagseries.sources import batches, jdbc, series_table
from tagseries.spec import METER_SPEC
from tagseries.streaming import ingest, live, table_topics, topics
from tagseries.streaming.decode import DECODED_MESSAGES_SQL

READING_COLUMNS = METER_SPEC.reading_columns


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, read from its Parquet file."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _unique(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


# Reports over the readings and the catalog.


def weekly_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, voltage against seven rows earlier in its series, with the
    percent growth as a label."""
    return growth.weekly_growth_rate(table(spark, tables_dir, "meters"))


def measure_percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the unrounded percent change of each measure against
    seven rows earlier in its series."""
    return growth.measure_percent_change(table(spark, tables_dir, "meters"))


def register_new_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of the readings that the catalog lacks, with their first tags."""
    return catalog.register_new_series(table(spark, tables_dir, "meters"), table(spark, tables_dir, "meter_series"))


def attach_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading of a registered series with its catalog tags."""
    return catalog.attach_tags(table(spark, tables_dir, "meters"), table(spark, tables_dir, "meter_series"))


def series_exists_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested name, the number of catalog entries with that name."""
    names = table(spark, tables_dir, "name_checks").select("check_id", "tbname")
    return catalog.series_exists_count(names, table(spark, tables_dir, "meter_series"))


def format_series_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demo series name and location text for each group id of the readings."""
    return catalog.format_series_names(table(spark, tables_dir, "meters"))


def tag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose tags differ from their series' registered tags."""
    return catalog.tag_conflicts(table(spark, tables_dir, "meters"), table(spark, tables_dir, "meter_series"))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series times holding more than one reading, and how many versions."""
    return catalog.duplicate_readings(table(spark, tables_dir, "meters"))


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and topic partition, position and unread count."""
    return topics.consumer_group_lag(
        table(spark, tables_dir, "meter_messages"), table(spark, tables_dir, "consumer_offsets")
    )


def batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of rejected raw batches with the reason each failed, if any."""
    return batches.batch_rejects(table(spark, tables_dir, "meter_batches"))


def calendar_weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and day, mean voltage against seven calendar days earlier."""
    return growth.calendar_growth(table(spark, tables_dir, "meters"))


def series_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag set a series was seen with, and when."""
    return catalog.series_tag_history(table(spark, tables_dir, "meters"))


def voltage_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose voltage is far outside what their series shows."""
    return outliers.value_outliers(table(spark, tables_dir, "meters"))


def meter_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of a day or more, and meters that never reported."""
    return silence.meter_outages(table(spark, tables_dir, "meters"), table(spark, tables_dir, "meter_series"))


def group_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times in which half of a device group's meters or more were silent."""
    return silence.group_outages(table(spark, tables_dir, "meters"), table(spark, tables_dir, "meter_series"))


def daily_energy_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy each meter measured per UTC day."""
    return energy.daily_energy(table(spark, tables_dir, "meters"))


def voltage_forecast(spark: SparkSession, tables_dir: str, first_day: date = date(2024, 3, 22)) -> DataFrame:
    """Each meter's expected mean voltage for the seven days from ``first_day`` on."""
    return forecast.forecast_daily_means(table(spark, tables_dir, "meters"), first_day)


# Series tables.


def load_meter_table(spark: SparkSession, tables_dir: str, name: str = "meters") -> DataFrame:
    """Create or replace series table ``name`` with all readings and read it
    back with the series name."""
    series_table.load_series_table(spark, table(spark, tables_dir, "meters"), name, new_run_dir(spark, "tables"))
    return series_table.read_series_table(spark, name)


def series_table_scan(spark: SparkSession, tables_dir: str, name: str = "meters_scanned") -> DataFrame:
    """Load the readings as series table ``name`` and scan all series as one
    relation of time, measures and tags."""
    series_table.load_series_table(spark, table(spark, tables_dir, "meters"), name, new_run_dir(spark, "tables"))
    return series_table.scan_series_table(spark, name)


def repair_series_table(spark: SparkSession, tables_dir: str, name: str = "meters_repaired") -> DataFrame:
    """Load the readings as series table ``name``, merge copies that agree and
    set aside those that don't; the table read back."""
    root = new_run_dir(spark, "tables")
    series_table.load_series_table(spark, table(spark, tables_dir, "meters"), name, root)
    series_table.repair_series_table(spark, name, root, f"{root}/disputed")
    return series_table.read_series_table(spark, name)


def erase_series(spark: SparkSession, tables_dir: str, name: str = "meters_erased") -> DataFrame:
    """Load the readings as series table ``name`` and erase the series that
    ``name_checks`` names; the table read back."""
    series_table.load_series_table(spark, table(spark, tables_dir, "meters"), name, new_run_dir(spark, "tables"))
    series_table.erase_series(spark, name, table(spark, tables_dir, "name_checks"))
    return series_table.read_series_table(spark, name)


def ingest_meter_batches(spark: SparkSession, tables_dir: str, name: str = "meters_ingest") -> DataFrame:
    """Validate the raw batches, register new series and append the readings
    of valid batches to a series table that starts with the catalog; return
    the readings written."""
    root = new_run_dir(spark, "ingest")
    series_table.create_series_table(spark, name, root, replace=True, catalog=table(spark, tables_dir, "meter_series"))
    batches.ingest_batches(
        spark, table(spark, tables_dir, "meter_batches"), name, "meter_batches", f"{root}/quarantine", f"{root}/ledger"
    )
    return series_table.read_series_table(spark, name)


def recover_rejected_batches(spark: SparkSession, tables_dir: str, name: str = "meters_recovered") -> DataFrame:
    """Ingest the raw batches, then append the valid rows of rejected ones; return
    these readings. Only the faulty rows stay in quarantine."""
    root = new_run_dir(spark, "recover")
    quarantine, ledger = f"{root}/quarantine", f"{root}/ledger"
    series_table.create_series_table(spark, name, root, replace=True, catalog=table(spark, tables_dir, "meter_series"))
    batches.ingest_batches(spark, table(spark, tables_dir, "meter_batches"), name, "meter_batches", quarantine, ledger)
    batches.recover_rejected_batches(spark, name, quarantine, ledger)
    return batches.recovered_readings(spark, name)


def stream_ingest_batches(spark: SparkSession, tables_dir: str, name: str = "meters_stream") -> DataFrame:
    """Ingest the raw batches as a stream into a series table that starts
    with the catalog; return the readings written."""
    root = new_run_dir(spark, "stream-ingest")
    series_table.create_series_table(spark, name, root, replace=True, catalog=table(spark, tables_dir, "meter_series"))
    ingest.ingest_batch_stream(spark, _path(tables_dir, "meter_batches"), name, f"{root}/stream")
    return series_table.read_series_table(spark, name)


# Topics.


def drain_meter_topic(spark: SparkSession, tables_dir: str, topic: str = "topic_meters") -> DataFrame:
    """A new group drains ``topic`` from the earliest offset; the decoded
    messages it received."""
    state = topics.drain_topic(
        spark, _path(tables_dir, "meter_messages"), topic, _unique("group"), new_run_dir(spark, "drain")
    )
    return topics.delivered(spark, state).select(
        "vgroup", "msg_offset", "tbname", "ts", "current", "voltage", "phase", "groupid", "location"
    )


def resume_meter_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart every consumer group from its committed positions; the decoded
    messages each group had not read."""
    commits = table(spark, tables_dir, "consumer_offsets")
    state = topics.resume_groups(spark, _path(tables_dir, "meter_messages"), commits, new_run_dir(spark, "resume"))
    return topics.delivered(spark, state).select(
        "group_id", "topic", "vgroup", "msg_offset", "tbname",
        "ts", "current", "voltage", "phase", "groupid", "location",
    )


def stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message of the topic log decoded as a stream, corrupt
    ones flagged (and quarantined) instead of stopping the stream."""
    log = _path(tables_dir, "meter_messages")
    group = _unique("decoder")
    subs = table(spark, tables_dir, "meter_messages").select(F.lit(group).alias("group_id"), "topic").distinct()
    state = topics.consume(
        spark, topics.read_log_stream(spark, log), subs, topics.ConsumerState(new_run_dir(spark, "decode"))
    )
    good = topics.delivered(spark, state).select(
        "topic", "vgroup", "msg_offset", "ts", "current", "voltage", "phase", "groupid", "location",
        F.lit(False).alias("is_corrupt"),
    )
    bad = topics.quarantined(spark, state).select(
        "topic",
        "vgroup",
        "msg_offset",
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("float").alias("current"),
        F.lit(None).cast("int").alias("voltage"),
        F.lit(None).cast("float").alias("phase"),
        F.lit(None).cast("int").alias("groupid"),
        F.lit(None).cast("string").alias("location"),
        F.lit(True).alias("is_corrupt"),
    )
    return good.unionByName(bad)


def stream_growth_rate(spark: SparkSession, tables_dir: str, topic: str = "topic_meters") -> DataFrame:
    """Weekly voltage growth per series over the readings a new group drains
    from ``topic``; messages without a series name are left out."""
    readings = drain_meter_topic(spark, tables_dir, topic).where(F.col("tbname").isNotNull())
    return growth.weekly_growth_rate(readings)


def live_series_status(spark: SparkSession, tables_dir: str, topic: str = "topic_meters") -> DataFrame:
    """A group stays subscribed to ``topic`` until it has added every message
    there is; the newest reading of each series."""
    return live.caught_up(spark, _path(tables_dir, "meter_messages"), topic, new_run_dir(spark, "series-status"), live.SERIES_STATUS)


def group_hourly_averages(spark: SparkSession, tables_dir: str, topic: str = "topic_meters") -> DataFrame:
    """A group stays subscribed to ``topic`` until it has added every message
    there is; mean measures by device group and hour."""
    return live.caught_up(spark, _path(tables_dir, "meter_messages"), topic, new_run_dir(spark, "group-hours"), live.GROUP_HOURS)


METERS_SCHEMA = T.StructType(
    [
        T.StructField("tbname", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("current", T.FloatType()),
        T.StructField("voltage", T.IntegerType()),
        T.StructField("phase", T.FloatType()),
        T.StructField("groupid", T.IntegerType()),
        T.StructField("location", T.StringType()),
    ]
)


def topic_query(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "topic_meters_view",
    where: str = "voltage >= 220",
    columns: tuple[str, ...] = ("ts", "voltage", "location"),
) -> DataFrame:
    """Define ``topic`` as a filtering query over the readings table (replacing
    any topic of that name) and drain it with a new group."""
    table_topics.define_topic(spark, topic, _path(tables_dir, "meters"), METERS_SCHEMA, where, list(columns))
    return table_topics.drain_topic(spark, topic, new_run_dir(spark, "topic-group"))


def meter_demo_run(spark: SparkSession, tables_dir: str, name: str = "demo_meters") -> DataFrame:
    """The whole demo on an empty store: reset the store and its topic, ingest
    the raw batches, scan the table, drain the topic with a new group and
    report weekly growth over the table.

    Raises when the scan or the drain does not return exactly the written
    readings.
    """
    root = new_run_dir(spark, "demo")
    location = series_table.create_series_table(spark, name, root, replace=True)
    readings_schema = spark.table(name).schema
    topic = f"{name}_topic"
    table_topics.define_topic(spark, topic, f"{location}/readings", readings_schema)
    batches.ingest_batches(
        spark, table(spark, tables_dir, "meter_batches"), name, "demo", f"{root}/quarantine", f"{root}/ledger"
    )
    written = series_table.read_series_table(spark, name)
    scanned = series_table.scan_series_table(spark, name)
    drained = table_topics.drain_topic(spark, topic, f"{root}/group").select(*READING_COLUMNS)
    n_written = written.count()
    if scanned.count() != n_written or drained.count() != n_written:
        raise RuntimeError("scan or drain does not return the written readings")
    if drained.exceptAll(written).limit(1).count() != 0:
        raise RuntimeError("drained readings differ from the written ones")
    return growth.weekly_growth_rate(written)


# Building blocks as queries of their own.


def lag_rows(spark: SparkSession, tables_dir: str, offset: int = 7) -> DataFrame:
    """Per reading, the voltage ``offset`` rows earlier in its series."""
    return growth.lag_rows(table(spark, tables_dir, "meters"), offset=offset)


def series_filter(spark: SparkSession, tables_dir: str, name: str = "d0") -> DataFrame:
    """All readings of one series, by exact name; the filter reaches the scan."""
    return series_table.series_filter(table(spark, tables_dir, "meters"), name)


def series_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series name with a chosen, renamed subset of reading columns."""
    return series_table.series_projection(
        table(spark, tables_dir, "meters"), {"ts": "ts", "voltage": "volts", "location": "location"}
    )


def sql_over_view(spark: SparkSession, tables_dir: str, view: str = "meters_view", min_voltage: int = 225) -> DataFrame:
    """Name the readings as a view (replacing an earlier view of that name)
    and select high-voltage readings with parameterised Spark SQL."""
    jdbc.sql_over_view(spark, table(spark, tables_dir, "meter_series"), view)
    return jdbc.sql_over_view(
        spark,
        table(spark, tables_dir, "meters"),
        view,
        f"SELECT tbname, ts, voltage FROM {view} WHERE voltage >= :v",
        {"v": min_voltage},
    )


def series_append(
    spark: SparkSession, tables_dir: str, name: str = "meters_append", split_at: str = "2024-03-16"
) -> DataFrame:
    """Create a series table and append the readings in two deliveries, split
    at ``split_at``; a series keeps the tags it was first registered with."""
    readings = table(spark, tables_dir, "meters")
    series_table.create_series_table(spark, name, new_run_dir(spark, "append"), replace=True)
    cut = F.lit(split_at).cast("timestamp")
    series_table.append_readings(spark, name, readings.where(F.col("ts") < cut), "first")
    series_table.append_readings(spark, name, readings.where(F.col("ts") >= cut), "second")
    return series_table.read_series_table(spark, name)


def epoch_millis_to_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading times of the raw batch rows, from epoch-millisecond text to
    timestamps (NULL where the text is not an integer)."""
    raw = table(spark, tables_dir, "meter_batches")
    text = F.btrim(F.col("ts"), F.lit(" \t"))
    millis = F.when(text.rlike(batches.INTEGER_TEXT), text.try_cast("bigint"))
    return raw.select("batch_id", "row_no", naming.epoch_millis_to_ts(millis).alias("ts"))


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the unrounded percent change of voltage against seven
    rows earlier in its series."""
    lagged = growth.lag_rows(table(spark, tables_dir, "meters"))
    return lagged.select(
        "tbname", "ts", "voltage", "voltage_last_week",
        growth_functions.percent_change("voltage", "voltage_last_week").alias("pct"),
    )


def round_half_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter steps of voltage around 220 V rounded to one decimal, ties away
    from zero: ties of both signs occur."""
    meters = table(spark, tables_dir, "meters")
    return meters.select(
        "tbname", "ts", growth_functions.round_half_up((F.col("voltage") - 220) / 4, 1).alias("rounded")
    )


def percent_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the weekly growth as a label; NULL stays NULL."""
    report = growth.weekly_growth_rate(table(spark, tables_dir, "meters"))
    return report.select("tbname", "ts", F.col("weekly_growth_rate").alias("label"))


def subscribe_earliest(spark: SparkSession, tables_dir: str, topic: str = "topic_meters") -> DataFrame:
    """A group that subscribes after the messages were written still gets all
    of them: time, measures and tags of every decoded reading."""
    return drain_meter_topic(spark, tables_dir, topic).select(*METER_SPEC.scan_columns)


def stream_series_name(spark: SparkSession, tables_dir: str, topic: str = "topic_meters") -> DataFrame:
    """Drained readings with the series name each message carries."""
    return drain_meter_topic(spark, tables_dir, topic).select("tbname", *METER_SPEC.scan_columns)


def bounded_drain(
    spark: SparkSession, tables_dir: str, topic: str = "topic_meters", files_per_trigger: int = 1
) -> DataFrame:
    """Drain ``topic`` in micro-batches of at most ``files_per_trigger`` log
    files; everything present at start arrives once."""
    state = topics.drain_topic(
        spark,
        _path(tables_dir, "meter_messages"),
        topic,
        _unique("bounded"),
        new_run_dir(spark, "bounded-drain"),
        max_files_per_trigger=files_per_trigger,
    )
    return topics.delivered(spark, state).select(
        "vgroup", "msg_offset", "tbname", "ts", "current", "voltage", "phase", "groupid", "location"
    )


# DuckDB answers of the jobs above, over the tables registered as views under
# their names. Composed from the operators' own SQL answers.
LOAD_METER_TABLE_SQL = series_table.LOADED_READINGS_SQL
SERIES_TABLE_SCAN_SQL = (
    "SELECT ts, \"current\", voltage, phase, groupid, location FROM (" + series_table.LOADED_READINGS_SQL + ")"
)
INGEST_METER_BATCHES_SQL = batches.INGESTED_READINGS_SQL
METER_DEMO_RUN_SQL = growth.weekly_growth_rate_sql(
    "(" + batches.ingested_readings_sql("(SELECT * FROM meter_series WHERE false)") + ")"
)
TOPIC_QUERY_SQL = "SELECT ts, voltage, location FROM meters WHERE voltage >= 220"
CONSUMER_GROUP_LAG_SQL = topics.CONSUMER_GROUP_LAG_SQL
STREAM_DECODE_SQL = (
    "SELECT topic, vgroup, msg_offset, ts, \"current\", voltage, phase, groupid, location, is_corrupt FROM ("
    + DECODED_MESSAGES_SQL
    + ")"
)
DRAIN_METER_TOPIC_SQL = (
    "SELECT vgroup, msg_offset, tbname, ts, \"current\", voltage, phase, groupid, location FROM ("
    + DECODED_MESSAGES_SQL
    + ") WHERE topic = 'topic_meters' AND NOT is_corrupt"
)
STREAM_GROWTH_RATE_SQL = growth.weekly_growth_rate_sql(
    "(SELECT * FROM ("
    + DECODED_MESSAGES_SQL
    + ") WHERE topic = 'topic_meters' AND NOT is_corrupt AND tbname IS NOT NULL)"
)
RESUME_METER_TOPIC_SQL = (
    """
WITH pos AS (
  SELECT group_id, topic, vgroup, arg_max(committed_offset, (committed_at, committed_offset)) AS p
  FROM consumer_offsets GROUP BY ALL),
subs AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
m AS (SELECT * FROM ("""
    + DECODED_MESSAGES_SQL
    + """) WHERE NOT is_corrupt)
SELECT s.group_id, m.topic, m.vgroup, m.msg_offset, m.tbname, m.ts, m."current", m.voltage, m.phase, m.groupid,
       m.location
FROM subs s JOIN m ON m.topic = s.topic
LEFT JOIN pos ON pos.group_id = s.group_id AND pos.topic = m.topic AND pos.vgroup = m.vgroup
WHERE m.msg_offset >= coalesce(pos.p, 0)
"""
)
LAG_ROWS_SQL = """
SELECT tbname, ts, voltage,
       lag(voltage, 7) OVER (PARTITION BY tbname ORDER BY ts ASC NULLS FIRST, voltage ASC NULLS FIRST)
         AS voltage_last_week
FROM meters
"""
SERIES_FILTER_SQL = "SELECT * FROM meters WHERE tbname = 'd0'"
SERIES_PROJECTION_SQL = "SELECT tbname, ts, voltage AS volts, location FROM meters"
SQL_OVER_VIEW_SQL = "SELECT tbname, ts, voltage FROM meters WHERE voltage >= 225"
SERIES_APPEND_SQL = series_table.LOADED_READINGS_SQL
EPOCH_MILLIS_TO_TS_SQL = r"""
SELECT batch_id, row_no,
       CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9)), '[+-]?[0-9]+')
            THEN epoch_ms(TRY_CAST(trim(ts, ' ' || chr(9)) AS BIGINT)) END AS ts
FROM meter_batches
"""
PERCENT_CHANGE_SQL = (
    "SELECT tbname, ts, voltage, voltage_last_week, "
    "(CAST(voltage AS DOUBLE) - voltage_last_week) / nullif(voltage_last_week, 0) * 100 AS pct FROM ("
    + LAG_ROWS_SQL
    + ")"
)
ROUND_HALF_UP_SQL = "SELECT tbname, ts, round((voltage - 220) / 4, 1) AS rounded FROM meters"
PERCENT_LABEL_SQL = "SELECT tbname, ts, weekly_growth_rate AS label FROM (" + growth.WEEKLY_GROWTH_RATE_SQL + ")"
SUBSCRIBE_EARLIEST_SQL = (
    "SELECT ts, \"current\", voltage, phase, groupid, location FROM (" + DRAIN_METER_TOPIC_SQL + ")"
)
STREAM_SERIES_NAME_SQL = (
    "SELECT tbname, ts, \"current\", voltage, phase, groupid, location FROM (" + DRAIN_METER_TOPIC_SQL + ")"
)
BOUNDED_DRAIN_SQL = DRAIN_METER_TOPIC_SQL
