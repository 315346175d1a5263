"""Keyed tables revised by streaming micro-batches.

A revision table is append-only: each micro-batch writes the rows it changed
into its own folder ``batch_id=N``, and the current value of a key is its
row from the highest batch. Spark may run a micro-batch again after a
failure; the batch then rewrites exactly its own folder, so a replayed batch
never adds a second copy of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class RevisionTable:
    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = tuple(keys)

    def append_batch(self, batch: DataFrame, batch_id: int, *partition_by: str) -> None:
        """``foreachBatch`` sink: store this micro-batch's revised rows under its id."""
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/batch_id={batch_id}")

    def exists(self) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return bool(p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p))

    def history(self, schema: str | None = None) -> DataFrame:
        """All revisions; with a ``schema`` also while every batch is still empty."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def current(self) -> DataFrame:
        """The latest revision of every key."""
        h = self.history()
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return h.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")
