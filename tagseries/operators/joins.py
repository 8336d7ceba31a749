"""Joins of large reading tables with series-sized tables.

Readings are skewed by series: one device may hold a large share of all rows.
A shuffle join on the series name would send all of that device's rows to one
task, so the series-sized side is broadcast when a bounded count proves it
small. Beyond the bound the join shuffles and relies on adaptive execution to
split skewed partitions (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest series-sized side, in rows, that is broadcast to every executor.
# A catalog row is a name and a few tags, so this is tens of megabytes.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stops early on a large
    side; on a Parquet table the count reads only file footers.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_series_sized(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with the series-sized ``small``; broadcast ``small`` when
    a bounded count shows it fits, else a shuffle join with skew splitting."""
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)
