"""Topics defined as queries over a table.

A topic is a named streaming query over the files of a table: every row the
table holds, or gains later, that passes the topic's filter, with the topic's
columns. Defining a topic replaces any topic of that name. A new consumer
group drains it from the earliest file into a Parquet sink; Spark's file sink
commits each micro-batch in its own log, so readers of the sink see every row
exactly once, and a group that restarts from its checkpoint receives only
files added since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagseries.streaming.topics import stream_path


def define_topic(
    spark: SparkSession,
    name: str,
    table_path: str,
    schema: T.StructType,
    where: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Register topic ``name`` over the table files at ``table_path`` (a
    folder, glob or single Parquet file), dropping any topic of that name."""
    spark.catalog.dropTempView(name)
    stream = spark.readStream.schema(schema).parquet(stream_path(table_path))
    if where:
        stream = stream.where(where)
    if columns:
        stream = stream.select(*columns)
    stream.createOrReplaceTempView(name)
    return stream


def drop_topic(spark: SparkSession, name: str) -> bool:
    """Drop topic ``name``; False when there was none."""
    return spark.catalog.dropTempView(name)


def drain_topic(spark: SparkSession, name: str, group_root: str, timeout_s: float = 900.0) -> DataFrame:
    """Drain topic ``name`` with the consumer group whose folders are under
    ``group_root`` (a new folder is a new group, starting at the earliest
    file). Stops when everything present at start is delivered; returns all
    rows the group has received."""
    stream = spark.table(name)
    if not stream.isStreaming:
        raise ValueError(f"{name} is not a topic")
    sink, checkpoint = f"{group_root}/delivered", f"{group_root}/checkpoint"
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        if not query.awaitTermination(timeout_s):
            raise TimeoutError(f"topic {name} not drained within {timeout_s} s")
    finally:
        query.stop()
    return spark.read.schema(stream.schema).parquet(sink)
