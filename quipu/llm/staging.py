"""Intermediate results of iterative jobs, written as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quipu.session import hadoop_fs, run_folder


class Staging:
    """A fresh folder for one run. What is written there survives the loss of executors.

    Unlike ``checkpoint()``, reading a written table starts a new plan with no
    constraints of the old one, which pile up over many rounds.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, purpose)
        self.written: dict[str, int] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; the version written under this name before stays until ``drop_old``."""
        self.written[name] = self.written.get(name, 0) + 1
        path = f"{self.folder}/{name}-{self.written[name]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_old(self, name: str) -> None:
        """Delete the version before the latest, which nothing may read any more."""
        if self.written[name] > 1:
            self._delete(name, self.written[name] - 1)

    def drop(self, name: str) -> None:
        """Delete the latest version, if it is still there; nothing may read it any more."""
        self._delete(name, self.written[name])

    def _delete(self, name: str, version: int) -> None:
        fs, path = hadoop_fs(self.spark, f"{self.folder}/{name}-{version}")
        fs.delete(path, True)
