"""Reports over a topic that stay up to date while messages arrive.

A group subscribes to a topic and stays subscribed. At every tick, the messages
that arrived since are added to the report's totals, of which there is one row per
key. Totals only ever add up, so neither late messages nor the way in which the
log is cut into deliveries change a report.

Each micro-batch writes a new version of the totals and of the group's positions
(see ``tagseries.streaming.positions``), both from the version before it. One that
is repeated after a failure therefore counts nothing twice. A group started again on
the same folders goes on where it stopped. A few versions are kept for readers that
are still at work; the run that wrote older ones removes them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagseries.session import dynamic_partition_overwrite, remove_folder
from tagseries.streaming.decode import DECODED_MESSAGES_SQL, decode_messages
from tagseries.streaming.positions import POSITIONS_SCHEMA, advanced, unread
from tagseries.streaming.topics import read_log_stream

VERSION = "version"
KEPT_VERSIONS = 20
MESSAGE_COLUMNS = ["topic", "vgroup", "msg_offset", "tbname", "produced_at"]


@dataclass(frozen=True)
class LiveReport:
    """A report as totals that add up.

    schema  -- the totals' columns, as DDL
    keys    -- the columns that tell totals apart
    first   -- decoded messages to the totals of each alone
    merged  -- aggregates that merge the totals of one key, under their own names
    result  -- totals to the report
    """

    schema: str
    keys: tuple[str, ...]
    first: Callable[[DataFrame], DataFrame]
    merged: Callable[[], list[Column]]
    result: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveGroup:
    """The folders of a subscribed group."""

    spark: SparkSession
    root: str

    def _read(self, name: str, schema: str) -> DataFrame:
        schema = f"{schema}, {VERSION} bigint"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, version: int) -> None:
        with dynamic_partition_overwrite(rows.sparkSession):
            rows = rows.withColumn(VERSION, F.lit(version).cast("long"))
            rows.write.mode("overwrite").partitionBy(VERSION).parquet(f"{self.root}/{name}")

    def at(self, name: str, schema: str, version: int) -> DataFrame:
        """Table ``name`` as ``version`` left it."""
        return self._read(name, schema).where(F.col(VERSION) == version).drop(VERSION)

    def latest(self) -> int:
        """The last whole version, -1 before the first message. Positions are
        written last, so their version's totals are whole."""
        last = self._read("positions", POSITIONS_SCHEMA).agg(F.max(VERSION)).first()[0]
        return -1 if last is None else last

    def report(self, report: LiveReport) -> DataFrame:
        """The report as of now."""
        return report.result(self.at("totals", report.schema, self.latest()))

    def positions(self) -> DataFrame:
        """``topic``, ``vgroup`` and ``committed_offset``, below which the group has
        read every message."""
        rows = self.at("positions", POSITIONS_SCHEMA, self.latest())
        return rows.groupBy("topic", "vgroup").agg(F.max("position").alias("committed_offset"))

    def quarantined(self) -> DataFrame:
        """The corrupt messages the group has set aside."""
        return self._read("quarantine", "topic string, vgroup int, msg_offset bigint, tbname string, produced_at timestamp, payload binary").drop(VERSION)


def subscribe(
    spark: SparkSession,
    log_path: str,
    topic: str,
    root: str,
    report: LiveReport,
    every: str = "1 second",
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, LiveGroup]:
    """Keep ``report`` up to date with ``topic`` until the returned query is
    stopped. A new ``root`` is a new group, which starts at the earliest message."""
    group = LiveGroup(spark, root.rstrip("/"))
    own: list[int] = []

    def add(batch: DataFrame, version: int) -> None:
        # Versions follow each other without gaps; one without messages is empty.
        before = LiveGroup(batch.sparkSession, group.root)
        positions = before.at("positions", POSITIONS_SCHEMA, version - 1)
        messages = unread(batch, positions)
        decoded = decode_messages(messages, keep=[*MESSAGE_COLUMNS, "payload"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            corrupt = decoded.where("is_corrupt").select(*MESSAGE_COLUMNS, "payload")
            before._write("quarantine", corrupt, version)
            totals = before.at("totals", report.schema, version - 1)
            new = report.first(decoded.where(~F.col("is_corrupt"))).select(*totals.columns)
            totals = totals.unionByName(new).groupBy(*report.keys).agg(*report.merged()).select(*totals.columns)
            before._write("totals", totals, version)
            before._write("positions", advanced(positions, decoded), version)
        finally:
            decoded.unpersist()
        own.append(version)
        if len(own) > KEPT_VERSIONS:
            old = own.pop(0)
            for name in ("totals", "positions"):
                remove_folder(spark, f"{group.root}/{name}/{VERSION}={old}")

    log = read_log_stream(spark, log_path, [topic], max_files_per_trigger)
    writer = log.writeStream.foreachBatch(add).option("checkpointLocation", f"{group.root}/checkpoint")
    return writer.trigger(processingTime=every).start(), group


def caught_up(
    spark: SparkSession, log_path: str, topic: str, root: str, report: LiveReport, every: str = "1 second", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The report once every message present by then is added; the subscription
    ends there, and another one on ``root`` goes on."""
    query, group = subscribe(spark, log_path, topic, root, report, every, max_files_per_trigger)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return group.report(report)


READING = ["current", "voltage", "phase", "groupid", "location"]
_NEWEST = "newest struct<ts: timestamp, produced_at: timestamp, vgroup: int, msg_offset: bigint, current: float, voltage: int, phase: float, groupid: int, location: string>"

# The newest reading of every series, and how many there were. Structs compare
# field by field, so the greatest is the latest, with ties settled by the message.
SERIES_STATUS = LiveReport(
    schema=f"tbname string, {_NEWEST}, n_readings bigint",
    keys=("tbname",),
    first=lambda m: m.where("tbname IS NOT NULL AND ts IS NOT NULL").select(
        "tbname", F.struct("ts", "produced_at", "vgroup", "msg_offset", *READING).alias("newest"), F.lit(1).cast("long").alias("n_readings")
    ),
    merged=lambda: [F.max("newest").alias("newest"), F.sum("n_readings").alias("n_readings")],
    result=lambda t: t.select("tbname", "newest.ts", *[f"newest.{c}" for c in READING], "n_readings"),
)

HOUR = 3_600
MEASURES = ["current", "voltage", "phase"]


def _hour_start() -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros("ts") / (HOUR * 1_000_000)) * HOUR)


# Means of the measures by device group and hour, kept as sums and counts.
GROUP_HOURS = LiveReport(
    schema="groupid int, hour_start timestamp, n_readings bigint, " + ", ".join(f"sum_{m} double, n_{m} bigint" for m in MEASURES),
    keys=("groupid", "hour_start"),
    first=lambda m: m.where("ts IS NOT NULL").select(
        "groupid",
        _hour_start().alias("hour_start"),
        F.lit(1).cast("long").alias("n_readings"),
        *[c for m in MEASURES for c in (F.col(m).cast("double").alias(f"sum_{m}"), F.col(m).isNotNull().cast("long").alias(f"n_{m}"))],
    ),
    merged=lambda: [F.sum("n_readings").alias("n_readings"), *[F.sum(f"{s}_{m}").alias(f"{s}_{m}") for m in MEASURES for s in ("sum", "n")]],
    result=lambda t: t.select("groupid", "hour_start", "n_readings", *[F.try_divide(f"sum_{m}", f"n_{m}").alias(f"avg_{m}") for m in MEASURES]),
)

# The reports as DuckDB SQL over ``meter_messages``, for readings of one topic.
_READINGS_SQL = f"""(
  SELECT d.*, m.produced_at FROM ({DECODED_MESSAGES_SQL}) d
  JOIN (SELECT DISTINCT topic, vgroup, msg_offset, produced_at FROM meter_messages) m USING (topic, vgroup, msg_offset)
  WHERE NOT is_corrupt AND topic = 'topic_meters' AND ts IS NOT NULL)"""
SERIES_STATUS_SQL = f"""
SELECT tbname, ts, "current", voltage, phase, groupid, location, n_readings
FROM (SELECT *, count(*) OVER (PARTITION BY tbname) AS n_readings,
             row_number() OVER (PARTITION BY tbname ORDER BY ts DESC, produced_at DESC, vgroup DESC, msg_offset DESC) AS place
      FROM {_READINGS_SQL} WHERE tbname IS NOT NULL)
WHERE place = 1
"""
GROUP_HOURS_SQL = f"""
SELECT groupid, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings, avg(CAST("current" AS DOUBLE)) AS avg_current,
       avg(CAST(voltage AS DOUBLE)) AS avg_voltage, avg(CAST(phase AS DOUBLE)) AS avg_phase
FROM {_READINGS_SQL} GROUP BY ALL
"""
