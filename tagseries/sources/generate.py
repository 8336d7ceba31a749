"""Generated demo readings: N series with M readings each, 1 ms apart.

Measures are uniform integer draws, scaled and offset: current 10.00-10.99,
voltage 210-229, phase 1.0000-1.0099. A draw hashes (seed, column, row id)
with MD5, so the same seed gives the same rows at any partition count.
Series ``i`` is named ``d<i>``, has group id ``i`` and location
``location<i>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.functions.naming import epoch_millis_to_ts, location_name, series_name

# Epoch milliseconds of the first reading.
DEFAULT_START_MS = 1700000000001


def _draw(seed: int, column: str, row_id: Column, modulus: int) -> Column:
    """A uniform integer in [0, modulus) from the hash of (seed, column, id)."""
    h = F.md5(F.concat(F.lit(f"{seed}:{column}:"), row_id.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)


def generate_readings(
    spark: SparkSession,
    n_series: int,
    n_rows: int,
    seed: int = 42,
    start_ms: int = DEFAULT_START_MS,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n_series`` × ``n_rows`` readings in the insert shape: series name,
    tags, time and measures. Reading ``j`` of a series is at ``start_ms + j``."""
    ids = spark.range(0, n_series * n_rows, 1, num_partitions)
    rid = F.col("id")
    series = (rid / F.lit(n_rows)).cast("bigint")
    return ids.select(
        series_name(series).alias("tbname"),
        series.cast("int").alias("groupid"),
        location_name(series).alias("location"),
        epoch_millis_to_ts(rid % F.lit(n_rows), start_ms).alias("ts"),
        (F.lit(10) + _draw(seed, "current", rid, 100) * F.lit(0.01)).cast("float").alias("current"),
        (F.lit(210) + _draw(seed, "voltage", rid, 20)).cast("int").alias("voltage"),
        (F.lit(1) + _draw(seed, "phase", rid, 100) * F.lit(0.0001)).cast("float").alias("phase"),
    )
