"""Session helpers: the shared scratch folder, lineage cuts and checked broadcasts.

Intermediate results that feed more than one branch of a plan are written to
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so a lost
executor never forces a long recomputation and the branches read identical
rows.  Lookup sides are broadcast only after their row count is checked.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh folder of its own; on a
    cluster the setting is required, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rfmcat-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs inside the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/rfmcat/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    This cuts the lineage (a lost executor never reruns the plan above it),
    computes ``df`` exactly once, and gives every later branch the same rows.
    With ``by``, a column of few values, each value gets a folder of its own, so that
    a filter on it reads nothing else.
    """
    spark = df.sparkSession
    path = new_workspace(spark, "stage")
    if by is None:
        df.write.mode("errorifexists").parquet(path)
    else:
        df.write.mode("errorifexists").partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def cached_rows(df: DataFrame) -> tuple[DataFrame, int]:
    """Cache a small derived table and count its rows."""
    df = df.cache()
    return df, df.count()


def small_table(df: DataFrame, max_rows: int) -> DataFrame:
    """Cache a small derived table, check its size, and mark it for broadcast
    when it holds at most ``max_rows`` rows."""
    df, n = cached_rows(df)
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Larger sides stay as they are, so the join falls back to a shuffle join
    (with adaptive skew handling) instead of shipping an unbounded table to
    every executor.  ``df`` should be cheap to count, e.g. materialized.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def default_parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p
