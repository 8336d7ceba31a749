"""Near-duplicate embeddings by a subspace pigeonhole join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.llm.tables import components, written

# Rotated unit vectors are split into blocks of this many dimensions.
BLOCK = 16
# Two vectors within the distance that a cosine of C allows are, in at least one
# of B blocks, within a B-th of its square, so the middle between them is at
# most a quarter of that away from either. A vector reports every orthant of a
# block that it reaches within REACH of this budget. The whole budget (1.0)
# would reach some 190 orthants a block, this one about nine, and so misses some
# pairs. Those are found after further rotations, which miss others: together they
# turn ROTATED dimensions at least. Vectors of up to WHOLE dimensions have few
# orthants, use the whole budget and miss none.
REACH, ROTATED, WHOLE = 0.09, 128, 8
# Of the signs of all blocks, at most this share differs in pairs worth a look;
# at a cosine of 0.93 an eighth differs on average.
SIGNS_APART = 0.34


def _rotations(n: int) -> list[np.ndarray]:
    draw = np.random.default_rng(7)
    return [np.linalg.qr(draw.normal(size=(n, n)))[0] for _ in range(1 if n <= WHOLE else -(-ROTATED // n))]


def _orthants(block: np.ndarray, budget: float) -> list[int]:
    """Sign patterns within a squared distance of ``budget``."""
    order = np.argsort(block * block, kind="stable")
    squares = (block * block)[order].tolist()
    bits = (1 << order).tolist()
    home = int(((block >= 0) * (1 << np.arange(len(block)))).sum())
    found, k = [(0.0, -1, home)], 0
    while k < len(found):
        spent, last, signs = found[k]
        k += 1
        for i in range(last + 1, len(squares)):
            if spent + squares[i] > budget:
                break
            found.append((spent + squares[i], i, signs ^ bits[i]))
    return [signs for _, _, signs in found]


def _reached(turned: list[np.ndarray], least_cosine: float) -> list[int]:
    """The cells of a unit vector, given what each rotation makes of it."""
    n = len(turned[0])
    count = max(1, round(n / BLOCK))
    budget = (1.0 if n <= WHOLE else REACH) * (2 - 2 * least_cosine) / count / 4 + 1e-12
    blocks = [block for x in turned for block in np.array_split(x, count)]
    return [(b << 32) + s for b, block in enumerate(blocks) for s in _orthants(block, budget)]


def _cells(least_cosine: float):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            nodes, keys, signs = [], [], []
            for node, vector in zip(batch["node"].to_pylist(), batch["vector"]):
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                n = len(x)
                if n not in rotations:
                    rotations[n] = _rotations(n)
                x = x / np.linalg.norm(x)
                turned = [x @ rotation for rotation in rotations[n]]
                word = int.from_bytes(np.packbits(turned[0][:64] >= 0).tobytes().ljust(8, b"\0"), "little", signed=True)
                own = _reached(turned, least_cosine)
                keys += own
                nodes += [node] * len(own)
                signs += [word] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (keys, nodes, signs)], ["cell", "node", "signs"])

    return cells


def _confirmed(least_cosine: float):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["vector_a"], batch["vector_b"]):
                x, y = (v.values.to_numpy(zero_copy_only=False).astype(np.float64) for v in (x, y))
                keep.append(len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= least_cosine)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirmed


def near_vectors(
    vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links vectors of the same label with a cosine of ``least_cosine`` or more.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (that id is
    its own). A NULL label, and a vector that is NULL, empty, all zero or has a
    NULL or non-finite component, links with nothing; nor do vectors of
    different lengths. Other columns are ignored.

    Equal vectors are one class, so copies never make pairs of rows.
    """
    odd = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~odd & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).withColumn("usable", usable)
    rows = written(rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector"))), "vectors")
    classes = rows.where("usable").groupBy("node", "label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    classes = written(classes, "vector-classes")

    cells = classes.select("node", "vector").mapInArrow(_cells(least_cosine), "cell long, node long, signs long")
    cells = written(cells.join(classes.select("node", "label"), "node"), "orthants")
    a = cells.select("label", "cell", F.col("node").alias("a"), F.col("signs").alias("signs_a"))
    b = cells.select("label", "cell", F.col("node").alias("b"), F.col("signs").alias("signs_b"))
    near = F.bit_count(F.col("signs_a").bitwiseXOR(F.col("signs_b"))) <= int(64 * SIGNS_APART)
    pairs = a.join(b, ["label", "cell"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
    side = lambda end: classes.select(F.col("node").alias(end), F.col("vector").alias(f"vector_{end}"))
    links = written(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirmed(least_cosine), "a long, b long"), "vector-links")

    both = links.union(links.select("b", "a"))
    others = both.join(classes.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    grouped = components(links)
    found = classes.select("node", "copies", "id").join(others, "node", "left").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = found.groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(names, "component").select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    out = rows.select("id", "node").join(found, "node", "left")
    out = out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("node").isNotNull(), F.col("component_id")).otherwise(F.col("id")).cast("long").alias("component_id"))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
