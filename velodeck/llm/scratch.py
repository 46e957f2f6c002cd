"""Intermediate tables of one run, below the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velodeck.tables import new_work_dir


class Scratch:
    """Writes tables that several steps read, and removes its own folder at the end.

    A written table survives lost executors, and what reads it is not computed again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.tables = spark, new_work_dir(spark, name), 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure) -> None:
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """``df`` computed into a checkpoint, which outlives this folder."""
        sc = self.spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(self.path.rsplit("/", 2)[0])
        return df.checkpoint()
