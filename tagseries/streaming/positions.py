"""What a consumer has read of a topic: one position per partition, and one bit for
each message read ahead of it.

Logs may hold messages in any order and repeat them at any distance. A position
says that all messages below it are read. For those above it, the table has one
bitmap per SPAN offsets, so telling a repeated message from a new one needs no
list of what was delivered. Bitmaps below the position are dropped, so the table
stays a few rows per partition, however long the log is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.operators.joins import join_series_sized

PAIR = ["topic", "vgroup"]
# Offsets in one bitmap of Spark's bitmap functions.
SPAN = 32_768
POSITIONS_SCHEMA = "topic string, vgroup int, position bigint, span bigint, bits binary"
# A bitmap takes 4 KB, so this many of them are 40 MB.
MAX_BROADCAST_BITMAPS = 10_000


def _bit(bits: Column, place: Column) -> Column:
    """Whether the bit at ``place`` of a bitmap is set."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def unread(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """The ``messages`` (``topic``, ``vgroup``, ``msg_offset``) not yet read,
    without repeated ones."""
    spans = positions.select(*PAIR, "span", "bits")
    below = positions.groupBy(*PAIR).agg(F.max("position").alias("position"))
    rows = messages.distinct().withColumn("span", F.floor(F.col("msg_offset") / SPAN))
    rows = join_series_sized(rows, below, PAIR, "left", MAX_BROADCAST_BITMAPS)
    rows = rows.where(F.coalesce(F.col("msg_offset") >= F.col("position"), F.lit(True)))
    rows = join_series_sized(rows, spans, [*PAIR, "span"], "left", MAX_BROADCAST_BITMAPS)
    seen = F.coalesce(_bit(F.col("bits"), F.col("msg_offset") % SPAN), F.lit(False))
    return rows.where(~seen).select(*messages.columns)


def _read_from_start(bits: Column) -> Column:
    """How many bits are set before the first one that isn't."""
    digits = F.hex(bits)
    full = F.floor(F.length(F.regexp_extract(digits, "^(?:FF)*", 0)) / 2).cast("int")
    byte = F.coalesce(F.conv(F.substring(digits, 2 * full + 1, F.lit(2)), 16, 10).cast("int"), F.lit(0))
    ones = F.bit_count(F.shiftright(byte.bitwiseXOR(byte + 1), 1))
    return full * 8 + F.when(full < SPAN // 8, ones).otherwise(0)


def advanced(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """``positions`` after reading ``messages``."""
    new = messages.groupBy(*PAIR, F.floor(F.col("msg_offset") / SPAN).alias("span"))
    new = new.agg(F.bitmap_construct_agg(F.col("msg_offset") % SPAN).alias("bits"))
    both = positions.unionByName(new.withColumn("position", F.lit(0).cast("long")))
    spans = both.groupBy(*PAIR, "span").agg(F.max("position").alias("position"), F.bitmap_or_agg("bits").alias("bits"))
    pairs = spans.groupBy(*PAIR).agg(
        F.max("position").alias("position"),
        F.array_sort(F.collect_list(F.struct("span", _read_from_start(F.col("bits")).alias("read")))).alias("spans"),
    )
    # The position moves on through every span that begins where it stands.
    reached = F.aggregate(
        "spans",
        F.col("position"),
        lambda at, s: F.when(F.floor(at / SPAN) == s["span"], F.greatest(at, s["span"] * SPAN + s["read"])).otherwise(at),
    )
    pairs = pairs.select(*PAIR, reached.alias("position"))
    kept = spans.drop("position").join(pairs, PAIR)
    # The last span stays, as it carries the position.
    return kept.where(F.col("span") >= F.floor((F.col("position") - 1) / SPAN)).select(*PAIR, "position", "span", "bits")
