"""Removal of benchmark passages from training documents.

Benchmark texts are cut into windows of consecutive words. A window, written as
the numbers of its words, is a key of a hash table that every task holds, so a
hit in the table is an exact match and no two windows can be confused. Training
texts are scanned window by window; a window with a word that no benchmark text
has is skipped at once.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.llm.common import stored, text_bytes

WINDOW_WORDS = 13
#: A document is contaminated if at least one in so many of its words was hit.
WORDS_PER_HIT = 20
TABLE_BYTES = 32 << 20
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_RESULT = "struct<n_words:bigint,hits:array<struct<first:int,last:int>>,items:array<bigint>>"


def words_of(text: bytes) -> list[bytes]:
    """Normalised words: ASCII letters in lower case, digits, and everything beyond ASCII."""
    return _WORD.findall(text.lower())


class WindowTable:
    """Windows of benchmark texts as sequences of word numbers, and the items they come from."""

    def __init__(self, items: list[tuple[int, str]], window_words: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, list[int]]] = {}
        for item, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text.encode())], np.int32)
            size = min(window_words, len(ids))
            for a in range(len(ids) - size + 1 if size else 0):
                found = self.windows.setdefault(size, {}).setdefault(ids[a:a + size].tobytes(), [])
                if item not in found:
                    found.append(item)

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[int]]:
        """Number of words, runs of hit words (first, last), and items whose windows occur."""
        words = words_of(text)
        n = len(words)
        ids = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, n)
        foreign = np.concatenate([[0], np.cumsum(ids < 0)])
        edges, items = np.zeros(n + 1, np.int32), set()
        for size, windows in self.windows.items():
            if size > n:
                continue
            for a in np.flatnonzero(foreign[size:] == foreign[:n + 1 - size]).tolist():
                if found := windows.get(ids[a:a + size].tobytes()):
                    items.update(found)
                    edges[a] += 1
                    edges[a + size] -= 1
        hit = np.diff(np.concatenate([[0], np.cumsum(edges[:n]) > 0, [0]]).astype(np.int8))
        return n, list(zip(np.flatnonzero(hit > 0).tolist(), (np.flatnonzero(hit < 0) - 1).tolist())), items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                            item_text: str = "text", window_words: int = WINDOW_WORDS,
                            table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Add ``found`` (n_words, hits, items) to every row of ``docs``.

    ``hits`` are runs of word positions inside any occurring window; ``items`` are
    the keys of the benchmark texts those windows belong to. A benchmark text
    shorter than a window is one window; one without words, text or key matches
    nothing. A null document has no words.

    A table of windows is built from at most about ``table_bytes`` of benchmark
    text. A larger benchmark is taken in several parts, one pass over the
    documents each, so that no task ever holds more than one part.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_key).cast("bigint").alias("item"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // table_bytes + 1
    docs = docs.withColumn("found", F.lit(None).cast(_RESULT))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        table = spark.sparkContext.broadcast(WindowTable([tuple(r) for r in rows], window_words))
        docs = docs.withColumn("now", _scanner(table)(F.col(text)))
        docs = docs.withColumn("found", F.when(F.col("found").isNull(), F.col("now")).otherwise(F.struct(
            F.col("now.n_words"), _united(F.concat("found.hits", "now.hits")).alias("hits"),
            F.array_union("found.items", "now.items").alias("items")))).drop("now")
        if part < parts - 1:
            docs = stored(docs, "benchmark-part")
    return docs


def _scanner(table: Broadcast):
    """Column function that scans texts with a broadcast ``WindowTable``."""
    run = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(run)), ("items", pa.list_(pa.int64()))])

    @F.arrow_udf(_RESULT)
    def scan(column: pa.Array) -> pa.Array:
        data, ends = text_bytes(column)
        made = []
        for a, b in zip(ends[:-1], ends[1:]):
            n, hits, items = table.value.scan(data[a:b].tobytes())
            made.append({"n_words": n, "hits": [{"first": x, "last": y} for x, y in hits], "items": sorted(items)})
        return pa.array(made, kind)

    return scan.asNondeterministic()  # a filter on the result must not scan a second time


def _united(runs: F.Column) -> F.Column:
    """Overlapping or adjacent runs of positions made one."""
    none = F.slice(runs, 1, 0)

    def add(done: F.Column, run: F.Column) -> F.Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        return F.when(last.isNull() | (run["first"] > last["last"] + 1), F.concat(done, F.array(run))).otherwise(
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)))

    return F.aggregate(F.array_sort(runs), none, add)


def hit_words() -> F.Column:
    """Number of words inside the runs of ``found``."""
    return F.aggregate("found.hits", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)


def contaminated() -> F.Column:
    """True where benchmark passages make up enough of a document to drop it."""
    return (hit_words() > 0) & (hit_words() * WORDS_PER_HIT >= F.col("found.n_words"))


def without_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of documents with ``found`` hits by the text without those words.

    What stands between the words of a run goes too; the rest stays as it was.
    """

    @F.arrow_udf("string")
    def cut(column: pa.Array, hits: pa.Array) -> pa.Array:
        made = []
        for value, runs in zip(column.to_pylist(), hits.to_pylist()):
            if value and runs:
                raw = value.encode()
                spans = [m.span() for m in _WORD.finditer(raw.lower())]
                for run in reversed(runs):
                    raw = raw[:spans[run["first"]][0]] + raw[spans[run["last"]][1]:]
                value = raw.decode()
            made.append(value)
        return pa.array(made, pa.string())

    hit = F.size("found.hits") > 0  # only texts with hits are handed over
    return docs.withColumn(text, F.when(hit, cut(F.when(hit, F.col(text)), F.col("found.hits"))).otherwise(F.col(text)))


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.col("found.items").cast("array<string>")), ",")
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), hit_words().alias("n_hit"),
                        F.size("found.items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
