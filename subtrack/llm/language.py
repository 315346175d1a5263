"""Language identification by prediction by partial matching.

Every language gets a tree of byte contexts: for the last ``order`` bytes, the
last one less, and so on, it knows how often each byte followed. A byte that was
seen after the longest context costs the logarithm of its share; otherwise an
escape is paid and the next shorter context decides, down to equal chances for
all 256 bytes. The statistics are frozen after training, so the cost of a byte
depends on nothing but the bytes just before it. The trees are therefore
compiled into one table of exact code lengths, and a text is scored by looking
up each of its bytes for all languages at once. The language with the shortest
code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.llm.common import text_bytes

UNKNOWN = "und"
ORDER = 2
_BLOCK = 1 << 19


@dataclass
class LanguageModel:
    """Code lengths in bits: ``bits[state[last bytes] * 256 + byte]`` has one value per language."""

    languages: list[str]
    order: int
    state: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits of each text under each language; every text starts with ``order`` bytes of padding."""
        total = np.zeros((len(ends) - 1, len(self.languages)))
        for a in range(self.order, len(text), _BLOCK):
            b = min(a + _BLOCK, len(text))
            window = text[a - self.order:b].astype(np.int32)
            past = np.zeros(b - a, np.int32)
            for k in range(self.order):
                past = past << 8 | window[k:k + b - a]
            costs = self.bits[self.state[past] * 256 + window[self.order:]]
            first, last = np.searchsorted(ends, [a, b - 1], side="right") - 1
            starts = ends[first:last + 1]
            for k in range(self.order):  # padding costs nothing
                pad = starts + k - a
                costs[pad[(pad >= 0) & (pad < b - a)]] = 0
            full = np.flatnonzero(ends[first + 1:last + 2] > starts) + first
            total[full] += np.add.reduceat(costs, np.maximum(ends[full], a) - a, axis=0, dtype=np.float64)
        return total


def _padded(text: F.Column, order: int) -> F.Column:
    return F.concat(F.lit(" " * order), F.lower(F.coalesce(text, F.lit(""))))


def compile_model(counts: pd.DataFrame, order: int) -> LanguageModel:
    """Turn counts of byte windows (lang, window, n) into the table of code lengths."""
    languages = sorted(counts["lang"].unique())
    lang = np.searchsorted(languages, counts["lang"])
    window, n = counts["window"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    width = len(languages)
    bits = np.full((1, 256, width), 8.0)  # equal chances below the shortest context
    tables, seen = [], np.zeros(1, np.int64)
    for length in range(order + 1):
        key, row = np.unique(window % 256 ** (length + 1) * width + lang, return_inverse=True)
        count, of, code = np.bincount(row, n), key % width, key // width
        past, place = np.unique(code >> 8, return_inverse=True)
        total = np.zeros((len(past), width))
        kinds = np.zeros((len(past), width))
        np.add.at(total, (place, of), count)
        np.add.at(kinds, (place, of), 1)
        bits = bits[np.searchsorted(seen, past % 256 ** max(length - 1, 0))].copy()
        known = np.where(kinds > 0, kinds / np.maximum(total + kinds, 1), 1)
        bits += -np.log2(known)[:, None, :]
        bits[place, code & 255, of] = -np.log2(count / (total + kinds)[place, of])
        tables.append((past, bits))
        seen = past
    state = np.zeros(256 ** order, np.int32)
    at = 0
    for length, (past, table) in enumerate(tables):
        state.reshape(256 ** (order - length), -1)[:, past] = np.arange(at, at + len(past))
        at += len(past)
    flat = np.concatenate([t for _, t in tables]).reshape(-1, width).astype(np.float32)
    return LanguageModel([str(x) for x in languages], order, state, flat)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER,
          documents_per_language: int = 4000) -> LanguageModel:
    """Fit the context trees on a bounded sample of labelled texts.

    About ``documents_per_language`` texts of each language are taken, chosen by
    a hash of the text; a language with fewer gives all. Equal texts count once.
    Rows without text or language teach nothing. Whole texts are counted, on the
    executors; only the counts of distinct byte windows come to the driver.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], order, np.zeros(256 ** order, np.int32), np.zeros((256, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, v in sizes.items()
                           for x in (k, min(1_000_000, 1_000_000 * documents_per_language // v + 1))])
    sample = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")]).distinct()
              .select("lang", _padded(F.col("text"), order).alias("text")))

    def windows(batches):
        for batch in batches:
            names, lang = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
            data, ends = text_bytes(batch.column("text"))
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for a in range(0, len(data) - order, _BLOCK):  # memory depends on the block, not on the batch
                size = min(_BLOCK, len(data) - order - a)
                codes = np.zeros(size, np.int64)
                for k in range(order + 1):
                    codes = codes << 8 | data[a + k:a + k + size]
                row = np.searchsorted(ends, np.arange(a, a + size), side="right") - 1
                whole = np.arange(a, a + size) + order < ends[row + 1]
                found.append(np.unique((codes * len(names) + lang[row])[whole], return_counts=True))
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)
            yield pa.record_batch({"lang": pa.array(names[keys % len(names)] if len(names) else [], pa.string()),
                                   "window": keys // max(len(names), 1), "n": n})

    counts = (sample.mapInArrow(windows, "lang string, window bigint, n bigint")
              .groupBy("lang", "window").agg(F.sum("n").alias("n")))
    return compile_model(counts.toPandas(), order)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``prediction`` (lang, score, bits_per_byte) to every row of ``docs``.

    ``score`` is the chance of the language against the other learned ones, from
    0 to 1. A text that is null or has no letter gets language ``und`` and score
    0, as does every text if nothing was learned. Ties go to the language that
    sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<lang:string,score:double,bits_per_byte:double>"

    @F.arrow_udf(kind)
    def predict(column: pa.Array) -> pa.Array:
        m = shared.value
        data, ends = text_bytes(column)
        bits = m.code_lengths(data, ends)
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        size = np.maximum(np.diff(ends) - m.order, 1)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(m.languages, dtype=object)[best], pa.string()), pa.array(score),
             pa.array(least / size)], ["lang", "score", "bits_per_byte"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    if not model.languages:
        return docs.withColumn("prediction", nothing)
    predict = predict.asNondeterministic()  # a filter on the result must not work it out a second time
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("prediction", F.when(has_letter, predict(_padded(F.col(text), model.order)))
                           .otherwise(nothing))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                    F.col("prediction.lang").alias("lang_pred"), F.col("prediction.score").alias("score"),
                    F.col("prediction.bits_per_byte").alias("bits_per_byte")))
