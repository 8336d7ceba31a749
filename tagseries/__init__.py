"""Tagged time series on Spark.

A series table holds readings of many devices (series). Each reading is a time
plus measures; each series carries tags (attributes of the device, not of the
reading) and a name. This package loads such tables, keeps a series catalog,
reads and writes relational stores over JDBC, consumes topic logs with
Structured Streaming, and computes per-series lag and growth rates.

All work is expressed with the DataFrame API so that Catalyst can push filters
and prune columns, and so that every step partitions across a cluster.
"""

from tagseries.spec import METER_SPEC, TableSpec

__all__ = ["METER_SPEC", "TableSpec"]
