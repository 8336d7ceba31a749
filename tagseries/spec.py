"""Table specification: which columns are the series key, the time, the
measures and the tags of a series table.

Operators take column names from a spec instead of hard-coding the meter
schema, so the same code serves any tagged series table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Columns of a tagged series table.

    key       -- the series name column (one value per device)
    time      -- the reading time column
    measures  -- (name, type) pairs of per-reading values
    tags      -- (name, type) pairs of per-series attributes
    max_text  -- maximum length (in characters) of each bounded string tag
    """

    key: str
    time: str
    measures: tuple[tuple[str, T.DataType], ...]
    tags: tuple[tuple[str, T.DataType], ...]
    max_text: tuple[tuple[str, int], ...] = ()

    @property
    def measure_names(self) -> list[str]:
        return [n for n, _ in self.measures]

    @property
    def tag_names(self) -> list[str]:
        return [n for n, _ in self.tags]

    @property
    def reading_columns(self) -> list[str]:
        """Columns of a stored reading, series key first."""
        return [self.key, self.time, *self.measure_names, *self.tag_names]

    @property
    def scan_columns(self) -> list[str]:
        """Columns of a table scan: time, measures, tags (no series key)."""
        return [self.time, *self.measure_names, *self.tag_names]

    def type_of(self, name: str) -> T.DataType:
        for n, t in (*self.measures, *self.tags):
            if n == name:
                return t
        if name == self.key:
            return T.StringType()
        if name == self.time:
            return T.TimestampType()
        raise KeyError(name)

    def reading_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.type_of(c), True) for c in self.reading_columns])

    def scan_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.type_of(c), True) for c in self.scan_columns])


# The meter readings table: time, three measures and two tags, with the
# location tag declared as varchar(24).
METER_SPEC = TableSpec(
    key="tbname",
    time="ts",
    measures=(("current", T.FloatType()), ("voltage", T.IntegerType()), ("phase", T.FloatType())),
    tags=(("groupid", T.IntegerType()), ("location", T.StringType())),
    max_text=(("location", 24),),
)
