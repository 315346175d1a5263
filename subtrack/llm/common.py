"""Helpers shared by the corpus operators: stored intermediate tables, Arrow text access, components."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder that the driver and all executors can reach.

    It lies under ``spark.checkpoint.dir``. Only a local session may go without
    that setting; it then gets a temporary folder of this machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="subtrack-shared-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a shared folder and read back, which cuts its lineage.

    Later steps survive a lost executor without computing ``df`` again.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column as one array, and the row boundaries; null counts as empty."""
    if pa.types.is_large_string(column.type):
        column = column.cast(pa.string())
    _, bounds, data = column.buffers()
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(bounds, np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return text, ends - ends[0]


def byte_classes(kept: Iterable[int]) -> bytes:
    """Table for ``words_in_blocks``: bytes of ``kept`` make words, ASCII letters in lower case, all others part them."""
    kept = set(kept)
    return bytes(c if c in kept else 32 for c in range(256)).lower()


def words_in_blocks(text: bytes, classes: bytes | None = None, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """All words of ``text`` in lists of about ``size`` bytes of text each, so that long texts take little memory.

    Words are parted by ASCII white space, and by what ``classes`` from ``byte_classes`` adds.
    """
    at = 0
    while at < len(text):
        block, end = text[at:at + size], at + size
        while end < len(text) and not (tail := text[end:end + 1]).isspace():  # no word is cut
            if classes and classes[tail[0]] == 32:
                break
            stop = end + 4096
            more = text[end:stop]
            parted = (more.translate(classes) if classes else more).split(None, 1)[0]
            block += more[:len(parted)]
            end += len(parted)
        yield (block.translate(classes) if classes else block).split()
        at = end


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``links`` (a, b) gives (node, component).

    The component is the smallest node in it; nodes without a link to another
    node do not appear. Union-find as alternating star contractions: first every
    larger neighbour of a node, then every smaller one is linked to the smallest
    neighbour, until the links stay the same. Rounds grow with the logarithm of
    the component size, and no component is ever gathered in one place.
    """
    pair = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    now, before = stored(pair.where("hi != lo").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                now.select("lo", "lo").distinct())
        before = state
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(now.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        large = stored(large.distinct(), "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(least.select("hi", "m")))
        now = stored(small.distinct(), "links")
