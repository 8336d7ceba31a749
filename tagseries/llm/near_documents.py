"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct shingles. A sketch keeps, for each of
``REGISTERS`` hash functions, the smallest hash of the set on an exponential
scale, cut to 16 bits. Registers of unions are register-wise maxima, and two
sets agree in a register about as often as they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.llm.tables import components, written
from tagseries.llm.words import Words, mix64, signed, word_runs

SHINGLE_WORDS = 5
# 40 bands of 4 registers. A pair at a similarity of 0.75 shares no band with a
# probability of about 3e-7, a pair at 0.8 of 6e-10.
BANDS, ROWS = 40, 4
REGISTERS = BANDS * ROWS
# The scale of the registers: each step is a factor of 1.001, offset by 20.
SCALE_BASE, SCALE_RATE = 1.001, 20.0

_MULTIPLIERS = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix64(np.arange(10_001, 10_001 + REGISTERS, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of shingle hashes, sorted. A text of fewer than
    ``SHINGLE_WORDS`` words has its whole sequence as its only shingle."""
    for i, j, words in word_runs(texts, lower=True):
        yield from _sets(words, j - i)


def _sets(words: Words, n: int) -> Iterator[np.ndarray]:
    k, offsets = SHINGLE_WORDS, words.offsets
    counts = np.diff(offsets)
    starts = np.arange(max(0, len(words.hashes) - k + 1))
    grams = words.span_hashes(starts, starts + k)
    short = np.flatnonzero((counts > 0) & (counts < k))
    whole = dict(zip(short.tolist(), words.span_hashes(offsets[short], offsets[short + 1])))
    for i in range(n):
        yield np.unique(grams[offsets[i] : offsets[i + 1] - k + 1]) if counts[i] >= k else np.array([whole[i]] if i in whole else [], np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        part = shingles[i : i + 1024, None] * _MULTIPLIERS
        part += _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    waits = -np.log1p(-np.minimum(least.astype(np.float64) / 2.0**64, 1 - 2.0**-53)) / SCALE_RATE
    steps = np.floor(1 - np.log(np.maximum(waits, 1e-300)) / np.log(SCALE_BASE))
    return np.clip(steps, 0, 65535).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets of known sizes,
    given how many of their registers are greater, smaller and equal."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    share_a, share_b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share_a / share_b, share_b / share_a)[:, None]
    odds = lambda x: -np.log1p(-x * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)
    greater = odds(np.maximum(share_a[:, None] - share_b[:, None] * grid, 1e-12))
    smaller = odds(np.maximum(share_b[:, None] - share_a[:, None] * grid, 1e-12))
    same = np.maximum(1 - greater - smaller, 1e-12)
    fit = above[:, None] * np.log(greater) + below[:, None] * np.log(smaller) + equal[:, None] * np.log(same)
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


# Buckets of up to this many sets give their pairs as rows. Larger ones are
# compared in tiles of TILE by TILE sets.
PAIRED_BUCKET, TILE = 32, 512
# Pairs whose most likely similarity is this far below the threshold aren't
# read in full: more than five standard errors of the estimate.
ESTIMATE_MARGIN = 0.2


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, sketches = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            nodes.append(mix64(np.bitwise_xor.reduce(mix64(shingles), keepdims=True) + shingles.sum(keepdims=True)) if len(shingles) else np.zeros(1, np.uint64))
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["mark"], pa.array(sizes, pa.int64()), pa.array(signed(np.concatenate(nodes or [np.zeros(0, np.uint64)]))), pa.array(sketches, pa.binary())],
            ["id", "mark", "n", "node", "sketch"],
        )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), REGISTERS)


def _similar_pairs(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (``a``, ``b``), those whose full sets are similar."""
    floor = percent / 100 - ESTIMATE_MARGIN

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = likely_similarity(_matrix(batch["sketch_a"]), _matrix(batch["sketch_b"]), batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(x >= floor))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"]), shingle_sets(batch["text_b"])):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda end, *columns: members.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns))
    drawn = pairs.join(side("a", "n", "sketch"), "a").join(side("b", "n", "sketch"), "b")
    drawn = drawn.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    drawn = written(drawn.mapInArrow(likely, "a long, b long"), "likely-pairs")
    return drawn.join(side("a", "text"), "a").join(side("b", "text"), "b").mapInArrow(similar, "a long, b long")


def _tile_links(percent: int):
    """Links between the two sides of a tile, from their full sets."""

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = list(shingle_sets(table["text"].combine_chunks())) if table.num_rows else []
        sizes = np.array([len(s) for s in sets], np.int64)
        side, node, component = (table[c].to_numpy() for c in ("side", "node", "component"))
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        out = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        if len(left) and len(right):
            _, column = np.unique(np.concatenate(sets), return_inverse=True)
            row = np.repeat(np.arange(len(sets)), sizes)
            both = np.zeros((len(left), len(right)), np.float32)
            for start in range(0, int(column.max()) + 1, 8192):
                inside = (column >= start) & (column < start + 8192)
                held = np.zeros((len(sets), 8192), np.float32)
                held[row[inside], column[inside] - start] = 1
                both += held[left] @ held[right].T
            union = sizes[left][:, None] + sizes[right][None, :] - both
            i, j = np.nonzero((100 * both >= percent * union) & (component[left][:, None] != component[right][None, :]))
            out = node[left[i]], node[right[j]]
        return pa.table({"a": pa.array(out[0], pa.int64()), "b": pa.array(out[1], pa.int64())})

    return links


def _large_bucket_links(shared: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links that the buckets too large for pairs still lack.

    ``shared`` has ``bucket``, ``node`` and ``component``. Buckets that overlap
    form a crowd. Its largest component needs no comparison within itself, so
    each set outside of it is compared with all sets of the crowd, in tiles.
    """
    first = shared.groupBy("bucket").agg(F.min("node").alias("b"))
    crowds = components(shared.join(first, "bucket").select(F.col("node").alias("a"), "b"))
    crowds = written(crowds.withColumnRenamed("component", "crowd").join(shared.select("node", "component").distinct(), "node"), "crowds")
    sizes = crowds.groupBy("crowd", "component").agg(F.count("*").alias("size"))
    sizes = sizes.groupBy("crowd").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("total"), F.max("size").alias("largest"))
    tiles = lambda n: F.ceil(F.col(n) / TILE).cast("int")
    sizes = sizes.where("total > largest").select("crowd", "main", tiles("total").alias("lefts"), F.ceil((F.col("total") - F.col("largest")) / TILE).cast("int").alias("rights"))
    dealt = crowds.join(sizes, "crowd")
    spot = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    left = dealt.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("rights") - 1))).select("crowd", spot("lefts").alias("i"), "j", F.lit(0).alias("side"), "node", "component")
    right = dealt.where("component != main").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("lefts") - 1))).select("crowd", "i", spot("rights").alias("j"), F.lit(1).alias("side"), "node", "component")
    rows = left.union(right).join(members.select("node", "text"), "node")
    return rows.groupBy("crowd", "i", "j").applyInArrow(_tile_links(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (long),
    ``component_id`` (smallest id in its group) and ``kept`` (that id is its
    own). NULL texts and texts without words have no shingles and stand alone.
    Rows with equal sets, repeated rows included, are one group; a NULL id can
    be in a group but never names one that has another id. Other columns are
    ignored.

    Equal sets meet first. Different sets that share a band are candidates:
    each is checked against the smallest of its bucket, then all pairs that
    are still in different groups are checked too, large buckets in tiles.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    mark = F.xxhash64("text").alias("mark")
    sketches = written(rows.select("id", "text", mark).mapInArrow(_sketches, "id long, mark long, n long, node long, sketch binary"), "sketches")
    sets = sketches.where("n > 0").groupBy("node").agg(F.min(F.struct("id", "mark")).alias("at"), F.max("n").alias("n"))
    pieces = F.array(*(F.xxhash64(F.lit(i), F.substring("sketch", 1 + 2 * ROWS * i, 2 * ROWS)) for i in range(BANDS)))
    banded = sketches.where("n > 0").select("node", F.explode(pieces).alias("bucket")).distinct()
    firsts = banded.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("size")).where("size > 1")
    shared = written(banded.join(firsts, "bucket"), "shared-bands")
    wanted = shared.select("node").distinct().join(sets.select("node", "at"), "node")
    wanted = wanted.select("node", F.col("at.id").alias("id"), F.col("at.mark").alias("mark"))
    same = lambda x, y: x["id"].eqNullSafe(y["id"]) & x["mark"].eqNullSafe(y["mark"])
    marked = rows.select("id", "text", mark)
    texts = wanted.join(marked, same(wanted, marked)).select("node", "text")
    drawn = sketches.select("node", "n", "sketch").dropDuplicates(["node"])
    members = written(texts.dropDuplicates(["node"]).join(drawn, "node"), "candidates")

    stars = shared.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_similar_pairs(stars, members, percent), "similar-pairs")
    grouped = components(links)
    open_ = shared.join(grouped, "node", "left").select("bucket", "size", "node", F.coalesce("component", "node").alias("component"))
    mixed = open_.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("bucket")
    open_ = written(open_.join(mixed, "bucket"), "open-buckets")
    small = open_.where(F.col("size") <= PAIRED_BUCKET)
    other = small.select("bucket", F.col("node").alias("b"), F.col("component").alias("other"))
    pairs = small.select("bucket", F.col("node").alias("a"), "component").join(other, "bucket").where("a < b and component != other")
    pairs = pairs.select("a", "b").distinct().join(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    more = _similar_pairs(pairs, members, percent)
    large = open_.where(F.col("size") > PAIRED_BUCKET)
    if large.limit(1).count():
        more = more.union(_large_bucket_links(large, members, percent))
    grouped = components(links.union(written(more, "late-links")))

    groups = sets.join(grouped, "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.col("at.id").alias("id"))
    names = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.select("node", "component").join(names, "component").select("node", "component_id")
    out = sketches.select("id", "n", "node").join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
