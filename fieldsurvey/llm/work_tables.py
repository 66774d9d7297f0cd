"""Intermediate tables of one run, on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsurvey.runtime import checkpoint_dir, ship_library, work_dir


class WorkTables:
    """Parquet tables under ``spark.checkpoint.dir`` that live until the run is over.

    A written table cuts the lineage, survives the loss of executors, and later
    steps read only the columns they need.  What a run returns must not read
    them any more: ``result`` puts it in a checkpoint and removes the tables.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        ship_library(spark)
        checkpoint_dir(spark)
        self.spark, self.folder, self.count = spark, work_dir(spark, purpose), 0
        self.kept: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.kept.append((out, path))
        return out

    def release(self, *done: DataFrame) -> None:
        """Remove tables that ``keep`` returned and nothing reads any more."""
        for out, path in self.kept:
            if any(out is table for table in done):
                self._delete(path)
        self.kept = [(out, path) for out, path in self.kept if not any(out is table for table in done)]

    def result(self, df: DataFrame) -> DataFrame:
        out = df.checkpoint()
        self.drop()
        return out

    def drop(self) -> None:
        """Remove the folder that this run made."""
        self._delete(self.folder)

    def _delete(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
