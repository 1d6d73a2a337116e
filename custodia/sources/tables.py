"""Parquet tables in a data folder, and lineage cuts for iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage's table, replacing the previous version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for state that must outlive a job.

    The default warehouse folder is local to each machine, so nothing stands in
    for a missing spark.checkpoint.dir.
    """
    d = checkpoint_dir(spark)
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    return d.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint folder and return it.

    Iterative jobs call this every few rounds so that their plans stay
    short and a lost executor is recovered from the checkpoint instead of
    the whole lineage. Without spark.checkpoint.dir the DataFrame is
    persisted to memory and disk instead. That keeps the whole lineage in the
    plan and recomputes from it if an executor is lost.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
