"""Session settings and shared storage locations.

The library never creates its own session for a job: the caller owns it. It
reads the shared folder for durable intermediate data from the session's
``spark.checkpoint.dir`` setting, which a cluster points at storage that every
executor can reach.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Settings that suit large series tables: adaptive execution that sizes
# shuffle partitions to about 128 MB and splits skewed joins and rebalances,
# scan splits of 256 MB, UTC session time, and Arrow for pandas conversions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shuffle_partitions_for(
    shuffle_bytes: int, partition_bytes: int = 256 << 20, minimum: int = 200, maximum: int = 100_000
) -> int:
    """Initial shuffle partitions for ``shuffle_bytes`` of shuffled data (the
    projected columns, not the whole input): about one per
    ``partition_bytes``, within [minimum, maximum]. Adaptive execution
    coalesces small partitions at run time; the cap keeps map-output tracking
    (maps × reducers) manageable."""
    return min(maximum, max(minimum, -(-shuffle_bytes // partition_bytes)))


def build_session(master: str | None = None, app_name: str = "tagseries", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: durable intermediate data must not go
    to a machine-local folder on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Within the block, an overwriting write replaces only the partitions it
    produces, whatever the session's setting; the setting is restored after."""
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key, "STATIC")
    spark.conf.set(key, "DYNAMIC")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def ensure_folder(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Make sure the Parquet folder ``path`` exists, so that reading it before
    any data arrived gives an empty table with ``schema``. An empty append
    adds no rows and leaves data already there untouched."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove ``path`` from whatever storage it is on. Only for folders that the
    same run made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
