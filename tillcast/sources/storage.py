"""Shared work folders for snapshots, tables, models and stream checkpoints.

Jobs that write put their output under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), or under the SQL warehouse when none is named.
Both are locations every executor can reach, unlike a machine-local temp dir.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared root, e.g. ``work_path(spark, "ingest", "train")``."""
    return "/".join([shared_root(spark), "tillcast", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, reusing the session's shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or work_path(spark, "_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Materialise ``df`` as a Parquet table in a fresh run folder of the shared root.

    Used where one expensive plan (the feature table) feeds several results,
    such as a quantile cutoff and the split it defines: the plan runs once,
    later reads prune to the columns they need, and a lost executor re-reads
    the written files instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = run_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root (never reused)."""
    import uuid

    return work_path(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None):
    """Write ``df`` as Parquet at ``path`` and return it read back from there.

    Reading back gives later steps a plan rooted at the written files, so
    they neither recompute the lineage nor depend on executors that made it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
