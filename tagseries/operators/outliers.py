"""Readings far outside what their own series normally shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagseries.operators.joins import DEFAULT_BROADCAST_ROWS, join_series_sized
from tagseries.spec import METER_SPEC, TableSpec

# Makes a median deviation comparable to a standard deviation.
NORMAL = 0.6745


def _median(counts: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The exact median of ``value``, of which each row stands for ``n``."""
    by_value = Window.partitionBy(key).orderBy(value)
    upto = F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(Window.partitionBy(key))
    placed = counts.select(key, value, "n", upto.alias("upto"), total.alias("total"))

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("upto") > place, F.col(value)))

    lower, upper = at(F.floor((F.col("total") - 1) / 2)), at(F.floor(F.col("total") / 2))
    return placed.groupBy(key).agg(((lower.cast("double") + upper.cast("double")) / 2).alias(name))


def value_outliers(
    readings: DataFrame, value: str = "voltage", limit: float = 3.5, spec: TableSpec = METER_SPEC, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """The readings whose ``value`` is far from their series' median.

    ``median_<value>`` is the exact median of the series' values, and ``deviation``
    that of their distances from it. ``score`` is 0.6745 times a reading's distance
    divided by the deviation; readings whose score is beyond ``limit`` on either side
    are returned, repeated ones each. NULL and NaN values don't count, and series
    whose deviation is 0 have no outliers.

    Medians come from how often each series has each value, so no series' readings
    are gathered or sorted. This suits measures of few different values.
    """
    k, median = spec.key, f"median_{value}"
    known = readings.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    counts = known.groupBy(k, value).agg(F.count("*").alias("n"))
    counts = counts.join(_median(counts, k, value, median), k)
    distance = F.col(value).cast("double") - F.col(median)
    deviations = counts.groupBy(k, F.abs(distance).alias("distance")).agg(F.sum("n").alias("n"))
    counts = counts.join(_median(deviations, k, "distance", "deviation"), k)
    score = F.try_divide(NORMAL * distance, F.col("deviation"))
    far = counts.select(k, value, median, "deviation", score.alias("score")).where(F.abs("score") > limit)
    # Rows of a series spread over its values, and few of these are outliers.
    found = join_series_sized(known.select(k, spec.time, value), far, [k, value], "inner", max_broadcast_rows)
    return found.select(k, spec.time, value, median, "deviation", "score")


VOLTAGE_OUTLIERS_SQL = """
WITH centred AS (
  SELECT tbname, ts, voltage, median(voltage) OVER (PARTITION BY tbname) AS median_voltage FROM meters WHERE voltage IS NOT NULL),
spread AS (SELECT *, median(abs(voltage - median_voltage)) OVER (PARTITION BY tbname) AS deviation FROM centred)
SELECT tbname, ts, voltage, median_voltage, deviation, 0.6745::DOUBLE * (voltage - median_voltage) / deviation AS score
FROM spread WHERE deviation > 0 AND abs(0.6745::DOUBLE * (voltage - median_voltage) / deviation) > 3.5
"""
