"""Log probabilities of texts under a maximum-entropy language model.

The next word is predicted in two steps, each a softmax over 32 outcomes: first its class,
then the word within the class. What stands before it is described by features: the last
word, the last two words, and the second last word alone. Each feature, and in
the second step each pair of a feature and a class, is hashed to one row of a weight table
of fixed size. On top of the features' weights every outcome has the logarithm of its
frequency, so that the model starts from plain word frequencies.

The 992 most frequent words fill 31 classes. All other words share the last class, in
which a word's chance follows from its frequency alone; one more place is for words never
seen. So the chances of all words add up to one, however many there are. Word frequencies
come from all training texts. The most frequent words go to every task; the others are
looked up by a join.

Training goes through all training texts once, in a few rounds. In each round tasks start
from the same weights, update them by gradients of small blocks of words, and return what
they changed. The changes of a row are averaged by how often each task used it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.llm.common import stored, text_bytes, words_in_blocks

WIDTH = 32
PREDICTED = (WIDTH - 1) * WIDTH
#: Words that every task holds with their counts, and the longest of them in bytes.
KNOWN_WORDS, KNOWN_BYTES = 1 << 16, 64
ROWS = 1 << 16
HISTORY = 2
ROUNDS = 2
SHARD_TOKENS = 4_000_000
STEP = 0.6
#: No weight grows beyond it, so that exponentials stay within 32-bit numbers.
LARGEST_WEIGHT = 12.0
#: Closes every text. White space cannot be part of a word.
END = b"\n"
_HELD_WORDS = 1 << 20
_BLOCK = 8192
_CHUNK_ROWS = 512
#: Odd multipliers that spread features over all rows.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _summed(values: np.ndarray, order: np.ndarray, starts: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Sums of the rows ``order`` of ``values`` in groups that begin at ``starts`` and have ``times`` rows each.

    Most groups have one row, which is copied, as summing costs much more for each group.
    """
    total = values.take(order.take(starts), axis=0)
    several = times > 1
    if several.any():
        sizes = times[several]
        total[several] = np.add.reduceat(values.take(order[np.repeat(several, times)], axis=0), np.cumsum(sizes) - sizes, axis=0)
    return total


@dataclass
class LanguageModel:
    """Frequent words in order of frequency with their counts, sizes of the training texts, and the weights."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    kinds: int
    weights: np.ndarray

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {word: k + 1 for k, word in enumerate(self.words)}  # 0 is any other word

    @cached_property
    def bias(self) -> np.ndarray:
        """Logarithms of the frequencies of all outcomes: a row for the words of each class, the last one for the classes."""
        n = np.zeros((WIDTH, WIDTH))
        n.ravel()[:min(len(self.counts), PREDICTED)] = self.counts[:PREDICTED]
        n[-1, :-1] = n[:-1].sum(axis=1)
        n[-1, -1] = self.tail_size
        return np.log(np.maximum(n, 1e-9) / np.maximum(n.max(axis=1, keepdims=True), 1)).astype(np.float32)

    @property
    def tail_size(self) -> int:
        """Occurrences of the words of the last class and one more for each of them and for unseen words."""
        return self.tokens - int(self.counts[:PREDICTED].sum()) + max(self.kinds - PREDICTED, 0) + 1

    def events(self, texts: Iterable[bytes], others: list[list[bytes]] | None = None
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Word ids of ``texts`` in blocks: text number, preceding ids (last first) and id of every word.

        Words that are not in ``words`` are added to ``others``, one list for each text.
        """
        held, size = [], 0
        for number, text in enumerate(texts):
            past = np.zeros(HISTORY, np.int32)
            if others is not None:
                others.append([])
            for words in chain(words_in_blocks(text.lower()), [[END]]):
                ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))
                if others is not None:
                    others[-1] += [words[k] for k in np.flatnonzero(ids == 0).tolist()]
                line = np.concatenate([past, ids])
                before = np.stack([line[HISTORY - k:len(line) - k] for k in range(1, HISTORY + 1)])
                held.append((np.full(len(ids), number), before, ids))
                past, size = line[-HISTORY:], size + len(ids)
                if size >= 8 * _BLOCK:
                    yield tuple(np.concatenate(part, axis=-1) for part in zip(*held))
                    held, size = [], 0
        if held:
            yield tuple(np.concatenate(part, axis=-1) for part in zip(*held))

    def steps(self, before: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The two choices that lead to each word: places in ``ids``, rows of the features, bias and outcome."""
        word = np.where((ids == 0) | (ids > PREDICTED), PREDICTED, ids - 1)
        kind = word // WIDTH
        yield np.arange(len(ids)), self._rows(before, WIDTH), self.bias[-1:], kind
        chosen = np.flatnonzero(kind < WIDTH - 1)
        of = kind[chosen]
        yield chosen, self._rows(before[:, chosen], of), self.bias.take(of, axis=0), word[chosen] % WIDTH

    def _rows(self, before: np.ndarray, of: np.ndarray | int) -> np.ndarray:
        last, second = before.astype(np.uint64)
        key = np.stack([last * _MIX[0] + np.uint64(1), (last * _MIX[1] + second) * _MIX[2] + np.uint64(2), second * _MIX[2]])
        key += np.asarray(of, np.uint64) * _MIX[3]
        key ^= key >> np.uint64(32)
        return (key * _MIX[1] >> np.uint64(48)).astype(np.uint16)

    def chances(self, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Chance of every outcome, given the rows of the features."""
        made = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            made += self.weights.take(row, axis=0)
        made += bias
        np.exp(made, out=made)
        made /= (made @ np.ones(WIDTH, np.float32))[:, None]
        return made

    def learn(self, texts: Iterable[bytes], squares: np.ndarray, uses: np.ndarray, step: float = STEP) -> None:
        """Update the weights by the gradients of small blocks of words, with a step for each row that shrinks with use."""
        for _, before, ids in self.events(texts):
            for a in range(0, len(ids), _BLOCK):
                for _, rows, bias, outcome in self.steps(before[:, a:a + _BLOCK], ids[a:a + _BLOCK]):
                    slope = self.chances(rows, bias)
                    slope[np.arange(len(outcome)), outcome] -= 1
                    order = np.argsort(rows, axis=None, kind="stable")
                    flat = rows.ravel()[order]
                    starts = np.flatnonzero(np.append(len(flat) > 0, flat[1:] != flat[:-1]))
                    used, times = flat[starts], np.diff(np.append(starts, len(flat)))
                    total = _summed(slope, order % max(len(outcome), 1), starts, times)
                    squares[used] += np.einsum("ij,ij->i", total, total)
                    uses[used] += times
                    total *= step
                    total /= np.sqrt(squares.take(used) + 1)[:, None]
                    changed = self.weights.take(used, axis=0)
                    changed -= total
                    self.weights[used] = np.clip(changed, -LARGEST_WEIGHT, LARGEST_WEIGHT, out=changed)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
        """Words of each text, log10(count + 1) over those in ``words``, log10 of the chance without words not in
        ``words``, which only count for their class, and those words."""
        others: list[list[bytes]] = []
        known = np.log10(np.concatenate([[1], self.counts + 1]))
        made = np.zeros((3, len(texts)))
        for number, before, ids in self.events(texts, others):
            chance = np.where(ids > PREDICTED, known[ids] - np.log10(self.tail_size), 0.0)
            for a in range(0, len(ids), _BLOCK):
                for at, rows, bias, outcome in self.steps(before[:, a:a + _BLOCK], ids[a:a + _BLOCK]):
                    found = self.chances(rows, bias)[np.arange(len(outcome)), outcome]
                    chance[a + at] += np.log10(np.maximum(found, 1e-30))
            for k, values in enumerate((None, known[ids], chance)):
                made[k] += np.bincount(number, values, len(texts))
        return *made, others


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all ``text`` values; ``END`` once for each text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        flushed = lambda: pa.record_batch({"word": pa.array(held.keys(), pa.binary()).cast(pa.string()),
                                           "n": pa.array(held.values(), pa.int64())})
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            for a, b in zip(ends[:-1], ends[1:]):
                for words in words_in_blocks(data[a:b].tobytes().lower()):
                    held.update(words)
            held[END] += len(batch)
            if len(held) > _HELD_WORDS:
                yield flushed()
                held = Counter()
        yield flushed()

    return texts.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _averaged_changes(texts: DataFrame, model: LanguageModel, shards: int) -> np.ndarray:
    """Changes of the weights that ``shards`` tasks make, each from the same start, averaged by use."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rows, size = ROWS, _CHUNK_ROWS

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = LanguageModel(start.words, start.counts, start.tokens, start.kinds, start.weights.copy())
        own.ids = start.ids  # made once in each worker process
        squares, uses = np.zeros(rows, np.float32), np.zeros(rows, np.float32)
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            own.learn((data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])), squares, uses)
        changed = (own.weights - start.weights).astype(np.float16)
        for a in range(0, rows if uses.any() else 0, size):
            yield pa.record_batch({"chunk": pa.array([a], pa.int32()), "uses": [uses[a:a + size].tobytes()],
                                   "change": [changed[a:a + size].tobytes()]})

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for chunk, uses, change in zip(*(column.to_pylist() for column in batch.columns)):
                used = np.frombuffer(uses, np.float32)[:, None]
                total, made = sums.setdefault(chunk, (np.zeros((size, 1)), np.zeros((size, WIDTH))))
                total += used
                made += used * np.frombuffer(change, np.float16).reshape(size, WIDTH)
        for chunk, (total, made) in sums.items():
            yield pa.record_batch({"chunk": pa.array([chunk], pa.int32()),
                                   "change": [(made / np.maximum(total, 1)).astype(np.float32).tobytes()]})

    found = (texts.coalesce(shards).mapInArrow(learned, "chunk int, uses binary, change binary")
             .repartition("chunk").mapInArrow(averaged, "chunk int, change binary"))
    change = np.zeros((rows, WIDTH), np.float32)
    for row in found.collect():  # the weight table, which has a fixed size
        change[row.chunk:row.chunk + size] = np.frombuffer(row.change, np.float32).reshape(size, WIDTH)
    return change


def train(texts: DataFrame, counts: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """Fit the model on all rows (key, text) of ``texts``, whose ``word_counts`` are ``counts``."""
    sizes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = F.col("word") == END.decode()
    top = (counts.where(F.octet_length("word") <= KNOWN_BYTES).orderBy(F.desc(end), F.desc("n"), "word")
           .limit(KNOWN_WORDS).toArrow())
    model = LanguageModel([w.encode() for w in top["word"].to_pylist()], top["n"].to_numpy().astype(np.int64), *sizes,
                          np.zeros((ROWS, WIDTH), np.float32))
    for part in range(rounds if model.tokens else 0):
        some = texts.where(F.pmod(F.xxhash64("key", "text"), F.lit(rounds)) == part)
        model.weights += _averaged_changes(some.select("text"), model, -(-model.tokens // (rounds * SHARD_TOKENS)))
    return model


def score_texts(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows of ``docs`` for which ``learn_from`` is true and score all of them.

    Returns the key with n_tokens (words and the end), n_known (those that occur in the
    training texts), train_tokens, base_score (log10 probability by smoothed word
    frequencies) and score (log10 probability by the model). Null texts are empty ones and
    have only their end. Repeated rows count and are scored each on its own. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), learn_from.alias("learn"))
    learned = rows.where("learn").select("key", "text")
    counts = stored(word_counts(learned.select("text")), "word-counts")
    model = train(learned, counts)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n_tokens:bigint,known:double,score:double,others:array<string>>")
    def scored(column: pa.Array) -> pa.Array:
        data, ends = text_bytes(column)
        n, known, score, others = shared.value.score([data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])])
        return pa.StructArray.from_arrays(
            [pa.array(n.astype(np.int64)), pa.array(known), pa.array(score), pa.array(others, pa.list_(pa.binary())).cast(
                pa.list_(pa.string()))], ["n_tokens", "known", "score", "others"])

    found = stored(rows.select("key", scored("text").alias("of")).select(
        F.monotonically_increasing_id().alias("row"), "key", "of.*"), "scored-texts")
    rare = (found.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("*").alias("rare"), F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs")))
    every = found.drop("others").join(rare, "row", "left").fillna(0, ["rare", "rare_known", "rare_logs"])
    size, tail = float(np.log10(model.tokens + model.kinds + 1)), float(np.log10(model.tail_size))
    return every.select(
        F.col("key").alias(key), "n_tokens", (F.col("n_tokens") - F.col("rare") + F.col("rare_known")).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("known") + F.col("rare_logs") - F.col("n_tokens") * size).alias("base_score"),
        (F.col("score") + F.col("rare_logs") - F.col("rare") * tail).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the seventh of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = score_texts(docs, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), *found.columns[1:])
