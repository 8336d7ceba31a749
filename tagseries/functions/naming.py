"""Naming scheme of demo series, epoch milliseconds and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_name(series_id: Column | str, prefix: str = "d") -> Column:
    """Series name from an integer id: the prefix then the id in base 10."""
    c = F.col(series_id) if isinstance(series_id, str) else series_id
    return F.concat(F.lit(prefix), c.cast("bigint").cast("string"))


# Epoch milliseconds of the first and last moment of the years 1 to 9999.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def location_name(series_id: Column | str, prefix: str = "location") -> Column:
    """Location text of a demo series: 'location' then the id in base 10."""
    return series_name(series_id, prefix)


def epoch_millis_to_ts(millis: Column | str, offset_ms: Column | int | None = None) -> Column:
    """Timestamp from epoch milliseconds, optionally plus an offset in ms; NULL
    outside of the years 1 to 9999."""
    c = F.col(millis) if isinstance(millis, str) else millis
    c = c.cast("bigint")
    if offset_ms is not None:
        c = c + (F.lit(offset_ms) if isinstance(offset_ms, int) else offset_ms)
    return F.when(c.between(*EPOCH_MILLIS_RANGE), F.timestamp_millis(c))


def utc_day(time: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    c = F.col(time) if isinstance(time, str) else time
    return F.date_from_unix_date(F.floor(F.unix_micros(c.cast("timestamp")) / 86_400_000_000).cast("int"))
