"""Stored tables, written in whole batches, and single-file CSV snapshots.

A table is a folder with a sub-folder ``batch=N`` for every write. Spark puts a
``_SUCCESS`` file into a folder when all of its files are complete, and only such
batches are read. A job that stops part-way leaves nothing that a reader would see,
so it is simply started again, and every earlier batch stays readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from subtrack.operators.publish import SCOPE_KEYS, latest_rows


def output_root(spark: SparkSession, name: str) -> str:
    """Folder for this library's tables under the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/subtrack/{name}"


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, never shared with another run."""
    return output_root(spark, f"runs/{name}-{uuid.uuid4().hex[:12]}")


class BatchTable:
    """A parquet table whose latest complete batch is its content."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self, file: str = "") -> list[int]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*{file}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(int(str(f.getPath().toString()).rpartition("batch=")[2].partition("/")[0]) for f in found or [])

    def batches(self) -> list[int]:
        """Numbers of the complete batches, oldest first."""
        return self._numbers("/_SUCCESS")

    def exists(self) -> bool:
        return bool(self.batches())

    def read(self) -> DataFrame:
        if not (known := self.batches()):
            raise FileNotFoundError(f"no complete batch of table {self.path}")
        return self.spark.read.parquet(f"{self.path}/batch={known[-1]}")

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and return it read back, which cuts its lineage."""
        folder = f"{self.path}/batch={max(self._numbers(), default=-1) + 1}"
        df.write.mode("errorifexists").parquet(folder)
        return self.spark.read.parquet(folder)


class PublishedTable(BatchTable):
    """A table to which every run adds its batch alone; the latest batch wins for each value of ``scope``."""

    def __init__(self, spark: SparkSession, path: str, scope: tuple[str, ...] = SCOPE_KEYS):
        super().__init__(spark, path)
        self.scope = scope

    def read(self, upto: int | None = None) -> DataFrame:
        """The table after its latest batch, or as it stood after batch ``upto``."""
        known = [n for n in self.batches() if upto is None or n <= upto]
        if not known:
            raise FileNotFoundError(f"no complete batch of table {self.path}")
        rows = self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/batch={n}" for n in known])
        return latest_rows(rows, self.scope)

    def publish(self, batch: DataFrame) -> DataFrame:
        self.rebuild(batch)
        return self.read()


def stored_dimension(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored and read back, so that the planner knows its size and broadcasts it only if it is small."""
    spark = df.sparkSession
    return BatchTable(spark, new_run_root(spark, name)).rebuild(df)


def write_single_csv(df: DataFrame, directory: str, file_name: str) -> str:
    """Write ``df`` as one CSV file with a header, replacing any earlier file of that name.

    Spark writes a folder of part files; the rows are written to a fresh
    staging folder as a single part and that file is then renamed onto the
    final name in one atomic rename that replaces an older file of the same
    name. Only the staging folder made here is removed afterwards. The frame
    is expected to be a small report (one row per slice and channel), since
    one file means one writing task.
    """
    spark, hadoop = df.sparkSession, df.sparkSession._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{directory.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}")
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(folder.toString())
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = files.globStatus(hadoop.Path(folder, "part-*"))
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {folder}, found {len(parts)}")
    target = hadoop.Path(f"{directory.rstrip('/')}/{file_name}")
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(
        parts[0].getPath(), target, replace)
    files.delete(folder, True)
    return target.toString()
