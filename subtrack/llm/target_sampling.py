"""Documents drawn so that their words follow those of a target collection.

Words are hashed into a fixed number of buckets. A bucket's gain is the logarithm of how
much more frequent it is in the target than in the documents, as a whole number, and the
weight of a document is the sum of the gains of its words. Adding seeded Gumbel noise to
the weights and taking the highest sums draws documents without replacement, each with a
chance in proportion to the exponential of its weight.

Weights are sums over bit planes. Plane k of a document has one bit for each bucket: bit k
of how often the document has it. The gains are sliced alike, as signed numbers. The
buckets that two planes have in common are counted by AND and a population count, and
count for the product of the planes' powers of two, so that the sums are exact. The highest
plane of the gains is the sign and counts against the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtrack.llm.common import byte_classes, stored, text_bytes, words_in_blocks

BUCKETS = 10_000
RUN_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Words have ASCII letters and digits and everything beyond ASCII.
_CLASSES = byte_classes([*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)])
#: Buckets and empty places, so that a plane fills whole 64-bit numbers.
_PLACES = -(-BUCKETS // 64) * 64


def bucket_counts(text: bytes, run_words: int = RUN_WORDS) -> tuple[int, np.ndarray]:
    """Number of words, and how often each bucket occurs among all runs of 1 to ``run_words`` words."""
    counts, before, n_words = np.zeros(_PLACES, np.int64), [], 0
    for found in words_in_blocks(text, _CLASSES):
        n_words += len(found)
        words = before + found
        for n in range(1, run_words + 1):
            run = words[max(len(before) - n + 1, 0):]
            features = run if n == 1 else map(b" ".join, zip(*(run[k:] for k in range(n))))
            hashes = np.fromiter(map(zlib.crc32, features), np.int64)
            counts += np.bincount(hashes % BUCKETS, minlength=_PLACES)
        before = words[len(words) - run_words + 1:] if run_words > 1 else []
    return n_words, counts


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of whole numbers, lowest plane first, 64 places to a number."""
    values = values.astype(f"u{next(size for size in (1, 2, 4, 8) if planes <= 8 * size)}")
    made = [np.packbits(values & values.dtype.type(1 << k)) for k in range(planes)]
    return np.array(made, np.uint8).reshape(-1, _PLACES // 8).view(np.uint64)


def gain_planes(gains: np.ndarray) -> np.ndarray:
    """Signed whole numbers as planes, the last of which is the sign."""
    return bit_planes(np.pad(gains, (0, _PLACES - len(gains))), int(np.abs(gains).max()).bit_length() + 1)


def sliced_sum(counts: np.ndarray, gains: np.ndarray) -> int:
    """Sum of ``counts`` times gains, the latter in ``gain_planes``."""
    planes = bit_planes(counts, int(counts.max()).bit_length())
    common = np.bitwise_count(planes[:, None] & gains).sum(axis=2, dtype=np.int64)
    common[:, -1] *= -1
    return int((common << (np.arange(len(planes))[:, None] + np.arange(len(gains)))).sum())


def bucket_totals(texts: DataFrame, run_words: int = RUN_WORDS) -> np.ndarray:
    """How often each bucket occurs in all ``text`` values."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PLACES, np.int64)
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            for a, b in zip(ends[:-1], ends[1:]):
                total += bucket_counts(data[a:b].tobytes(), run_words)[1]
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    found = texts.mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(BUCKETS, np.int64)
    totals[found["bucket"]] = found["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in ``target`` over that in ``source``, rounded down."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def noise(key: Column, seed: int = SEED) -> Column:
    """A thousand times a Gumbel variate, rounded down, that depends on ``key`` and ``seed`` alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("bigint") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
              run_words: int = RUN_WORDS, least_words: int = LEAST_WORDS, percent: int = PERCENT,
              seed: int = SEED) -> DataFrame:
    """Weigh every row of ``docs`` by its likeness to ``target`` and draw ``percent`` of them.

    Returns the key with n_features, weight, score (weight and noise) and rank, which counts
    the drawn rows from 1 and is null for all others. Only rows of ``least_words`` words can
    be drawn. Equal scores go to the smaller key, null keys first. Null and empty texts have
    no word and weight 0. Repeated rows are drawn each on its own. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_totals(rows.select("text"), run_words),
                         bucket_totals(target.select(F.col(target_text).alias("text")), run_words))
    sliced = spark.sparkContext.broadcast(gain_planes(gains))

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weighed(column: pa.Array) -> pa.Array:
        data, ends = text_bytes(column)
        made = np.zeros((3, len(column)), np.int64)
        for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            n_words, counts = bucket_counts(data[a:b].tobytes(), run_words)
            made[:, k] = n_words, counts.sum(), sliced_sum(counts, sliced.value) if n_words else 0
        return pa.StructArray.from_arrays(list(map(pa.array, made)), ["n_words", "n_features", "weight"])

    scored = stored(rows.select("key", weighed("text").alias("of")).select(
        "key", "of.*", (F.col("of.weight") + noise(F.col("key"), seed)).alias("score")), "weighed-documents")
    able = F.col("n_words") >= least_words
    # Sorted in ranges; the place in a range and the sizes of those before it give the rank.
    ordered = stored(scored.where(able).orderBy(F.desc("score"), "key")
                     .withColumn("place", F.monotonically_increasing_id()), "ranked-documents")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    drawn = ordered.count() * percent // 100
    found = ordered.join(sizes, part == F.col("part")).withColumn("rank", F.when(rank <= drawn, rank))
    columns = [F.col("key").alias(key), "n_features", "weight", "score"]
    return found.select(*columns, "rank").union(scored.where(~able).select(*columns, F.lit(None).cast("bigint")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, among all with their weights."""
    return draw_like(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                     spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
