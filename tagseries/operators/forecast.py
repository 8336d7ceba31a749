"""Forecast of daily means from a series' own level and the fleet's week.

A series with few readings says little about its level, so its mean is drawn towards
that of all series: the more, the less series differ beyond the noise of their
readings. The same goes for how weekdays differ. Readings are first summed up by
series and weekday, so a busy series costs no more than others.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagseries.functions.naming import utc_day
from tagseries.spec import METER_SPEC, TableSpec


def _trust(spread: float, noise: float) -> float:
    """How much of a difference to believe, from 0 to 1."""
    return spread / (spread + noise) if spread > 0 else 0.0


def forecast_daily_means(
    readings: DataFrame, first_day: date, days: int = 7, value: str = "voltage", spec: TableSpec = METER_SPEC
) -> DataFrame:
    """``forecast_<value>`` of each series for each of the ``days`` from ``first_day``
    on (UTC): the expected mean of ``value``.

    Only readings before ``first_day`` count, and series without a value there have no
    rows. Missing and infinite values are left out.
    """
    k, number = spec.key, F.col(value).cast("double")
    known = readings.select(k, utc_day(spec.time).alias("day"), number.alias("x")).where(F.col("day") < F.lit(first_day))
    known = known.where(~F.isnan("x") & (F.abs("x") < float("inf")))
    cells = known.groupBy(k, F.weekday("day").alias("weekday")).agg(F.count("*").alias("n"), F.sum("x").alias("sum"), F.sum(F.col("x") * F.col("x")).alias("squares"))
    own = Window.partitionBy(k)
    cells = cells.withColumns({"all": F.sum("n").over(own), "mean": F.sum("sum").over(own) / F.sum("n").over(own)})

    # A series' weekdays share its weight of one.
    part = F.col("n") / F.col("all")
    week = cells.groupBy("weekday").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("sum") - F.col("n") * F.col("mean")).alias("above"),
        F.sum(F.col("squares") - F.col("n") * F.col("mean") * F.col("mean")).alias("scatter"),
        F.sum(part).alias("series"),
        F.sum(part * F.col("mean")).alias("means"),
        F.sum(part * F.col("mean") * F.col("mean")).alias("mean_squares"),
        F.sum(part / F.col("all")).alias("inverse"),
    )
    week = week.collect()  # at most seven rows
    total = lambda name: sum(row[name] for row in week)
    series = max(total("series"), 1.0)
    noise = max(total("scatter"), 0.0) / max(total("n") - series, 1.0)
    centre = total("means") / series
    spread = total("mean_squares") / series - centre**2 - noise * total("inverse") / series
    effects = {row["weekday"]: row["above"] / row["n"] for row in week}
    unrest = sum(e * e for e in effects.values()) / max(len(week), 1) - sum(noise / row["n"] for row in week) / max(len(week), 1)
    effects = {row["weekday"]: effects[row["weekday"]] * _trust(unrest, noise / row["n"]) for row in week}

    believed = F.lit(spread) / (F.lit(spread) + F.lit(noise) / F.col("all")) if spread > 0 else F.lit(0.0)
    level: Column = F.lit(centre) + believed * (F.col("mean") - F.lit(centre))
    coming = [first_day + timedelta(days=i) for i in range(days)]
    each = F.explode(F.array(*(F.struct(F.lit(day).alias("day"), F.lit(effects.get(day.weekday(), 0.0)).alias("effect")) for day in coming)))
    found = cells.groupBy(k).agg(F.max("all").alias("all"), F.max("mean").alias("mean")).select(k, level.alias("level"), each.alias("at"))
    return found.select(k, "at.day", (F.col("level") + F.col("at.effect")).alias(f"forecast_{value}"))
