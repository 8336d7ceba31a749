"""Written intermediate tables, and connected components over links."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.session import new_run_dir, remove_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def _shuffles_end_with_the_job(spark: SparkSession) -> Iterator[None]:
    """Within the block, a job's shuffle files go when the job ends."""
    old = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, old)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, kept as Parquet in the session's shared folder.

    Later steps read the files, so a lost executor costs them no recomputation
    and the steps before need not keep their shuffle files.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    with _shuffles_end_with_the_job(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def temporary(df: DataFrame, purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    """As ``written``, for large tables that few steps need; also returns what
    removes the files after these."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    with _shuffles_end_with_the_job(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), lambda: remove_folder(spark, path)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (long columns ``a`` and ``b``).

    Returns one row per linked node: ``node`` and ``component``, the smallest
    node it can reach. Alternates two steps until nothing changes: each node
    hands its larger neighbours, then its smaller ones, to the smallest node
    it sees. Every step is a minimum per node and a join, so a node with very
    many links is combined before the shuffle and its join can be split.
    """
    ordered = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = written(links.where("a != b").select(*ordered(F.col("a"), F.col("b"))).distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = written(large.where("a != b").distinct(), "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select("b", "m").where("b != m").select(*ordered(F.col("b"), F.col("m"))).union(least.select("a", F.col("m").alias("b")))
        edges = written(small.distinct(), "small-star")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
