"""Session-level helpers: the shared work folder, databases and input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs stage files, checkpoint DataFrames and keep stream checkpoints
    beneath it, so every executor can reach them and they survive the loss
    of any one machine.  The setting is read from the session, never
    invented here: a session without it is a configuration error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/quipu/{purpose}-{uuid.uuid4().hex}"


def run_table(table: str) -> str:
    """A table name for one run of a job, so that runs side by side never share files or checkpoints.

    A job that is to continue its own table is given that table's name instead.
    """
    return f"{table}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/quipu/rdd")


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` when it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")


def quote_name(name: str) -> str:
    """Back-quote every part of a possibly qualified table or column name."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and the path object itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))
