"""Column-to-column functions (all built-in Spark expressions, no UDFs)."""
from tagseries.functions.naming import epoch_millis_to_ts, location_name, series_name

__all__ = [
    "epoch_millis_to_ts",
    "location_name",
    "series_name",
]
