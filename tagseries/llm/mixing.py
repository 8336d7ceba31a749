"""Mixing sources to target weights by iterative proportional fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.tables import written

# Sweeps end once no marginal is off by more than this share of its target.
TOLERANCE, MOST_SWEEPS = 0.001, 50


def word_cells(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """The words of each combination of values of ``columns``, counted in one
    pass over the texts: the columns as strings, and ``words``."""
    values = [F.col(name).cast("string").alias(name) for name in columns]
    counted = docs.select(*values, word_count(text_col).alias("words"))
    return written(counted.groupBy(*columns).agg(F.sum("words").alias("words")), "cells")


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Targets that lie between a column's own shares of all words (a power of
    1) and equal ones (0): columns ``value`` and ``share``."""
    own = cells.groupBy(F.col(column).alias("value")).agg(F.sum("words").alias("n"))
    return own.where("n > 0").select("value", F.pow("n", F.lit(power)).alias("share"))


def word_count(text_col: str) -> Column:
    """The words of a text, 0 for NULL; a document's weight in the mix."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Cells with ``weight``: their words, scaled to meet all marginals."""
    total = cells.agg(F.sum("words")).first()[0] or 0
    goals = {}
    for name, target in targets.items():
        known = target.select(F.col("value").cast("string").alias(name), F.col("share").cast("double").alias("share")).where("share > 0")
        known = known.groupBy(name).agg(F.sum("share").alias("share"))
        held = cells.select(name).distinct().withColumnRenamed(name, "own")
        known = written(known.join(held, F.col(name).eqNullSafe(F.col("own"))).drop("own"), "targets")
        goals[name] = known.withColumn("goal", F.col("share") * F.lit(float(total)) / F.lit(known.agg(F.sum("share")).first()[0] or 1.0)).drop("share")

    def scaled(weighted: DataFrame, name: str) -> DataFrame:
        sums = weighted.groupBy(name).agg(F.sum("weight").alias("sum")).withColumnRenamed(name, "own")
        goal = goals[name].withColumnRenamed(name, "goal_for")
        factors = sums.join(goal, F.col("own").eqNullSafe(F.col("goal_for")), "left")
        factors = factors.select("own", F.coalesce(F.try_divide("goal", "sum"), F.lit(0.0)).alias("factor"))
        moved = weighted.join(factors, F.col(name).eqNullSafe(F.col("own"))).drop("own")
        return moved.withColumn("weight", F.col("weight") * F.col("factor")).withColumn("off", F.greatest("off", F.abs(F.col("factor") - 1))).drop("factor")

    weighted = cells.withColumn("weight", F.col("words").cast("double")).withColumn("off", F.lit(0.0))
    for _ in range(MOST_SWEEPS):
        for name in targets:
            weighted = scaled(weighted, name)
        weighted = written(weighted, "raked")
        off = weighted.where("weight > 0").agg(F.max("off")).first()[0] or 0.0
        weighted = weighted.withColumn("off", F.lit(0.0))
        if off <= TOLERANCE:
            break
    return weighted.drop("off")


def mix_sources(
    docs: DataFrame, targets: dict[str, DataFrame], share: float = 0.5, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", cells: DataFrame | None = None
) -> DataFrame:
    """Samples documents so that words meet the target shares of each column.

    ``targets`` maps a column of ``docs`` to a table of its values (``value``)
    and their relative weights (``share``); NULL is a value like any other.
    Values without a target get none of the mix; targets without a document
    are left out. ``share`` is how much of all words to keep. ``cells`` are the
    ``word_cells`` of the targets' columns, if they are counted already.

    Returns ``docs`` with four more columns, which replace any of the same
    names: ``probability`` of being kept, ``kept`` (drawn by a hash of the id,
    alike in every run; repeated ids are drawn alike) and ``repeats``, how
    often a kept document counts: above 1 where the mix asks for more of a
    cell than it has. ``copies`` are whole repeats: the fraction of one is drawn by
    the same hash. A document without words is kept at the rate of its cell.
    """
    added = ("probability", "kept", "repeats", "copies")
    docs = docs.drop(*(c for c in added if c not in targets))
    cells = word_cells(docs, list(targets), text_col) if cells is None else cells
    rates = _rake(cells, targets).withColumn("_rate", F.coalesce(F.try_divide(F.col("weight") * share, F.col("words")), F.lit(share)))
    rates = rates.select(*(F.col(name).alias(f"_cell_{i}") for i, name in enumerate(targets)), "_rate")
    same = F.lit(True)
    for i, name in enumerate(targets):
        same = same & F.col(name).cast("string").eqNullSafe(F.col(f"_cell_{i}"))
    out = docs.join(rates, same, "left").drop(*(f"_cell_{i}" for i in range(len(targets))))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / float(1 << 52)
    out = out.withColumn("probability", F.least(F.col("_rate"), F.lit(1.0)))
    whole = F.floor("_rate")
    out = out.withColumn("copies", whole + (draw < F.col("_rate") - whole).cast("long"))
    return out.withColumn("kept", draw < F.col("probability")).withColumn("repeats", F.greatest("_rate", F.lit(1.0))).drop("_rate")


def drawn_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The sample itself: ``columns`` of what ``mix_sources`` returns, with as
    many rows for each document as it has ``copies``."""
    drawn = mixed.where("copies > 0")
    return drawn.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("_copy")
