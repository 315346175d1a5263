"""Passages that an earlier document has already, found through suffix order and cut out.

A byte goes if it lies in any string of 50 bytes that also starts in a document with a
smaller id. Strings that may repeat are narrowed down first. In every window of 50 bytes
the 16-byte string with the smallest hash is its anchor, so two documents with a common
window have a common anchor. Anchors of one document only need no further look.

Around each of the others a piece of text is taken that covers all windows it can anchor.
The pieces of a shard form a collection whose suffix order is built column by column, from
the right: each round puts one more symbol before the suffix of every piece, sorts the
suffixes stably by it, and derives the common prefixes of neighbours from those of the round
before. Only the newest column is held. Where neighbours have 50 bytes in common they are
the same window, and all but those in the smallest document are repeats.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.llm.common import stored, text_bytes

PASSAGE_BYTES = 50
ANCHOR_BYTES = 16
_BLOCK = 1 << 19
_SHARD_BYTES = 32 << 20
_SHARD_PIECES = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(text: np.ndarray, ends: np.ndarray, passage: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows of ``passage`` bytes within each text."""
    width = passage - ANCHOR_BYTES + 1
    places, hashes = [], []
    for a in range(0, len(text) - ANCHOR_BYTES + 1, _BLOCK):
        left = max(a - width + 1, 0)
        part = text[left:a + _BLOCK + passage - 1]
        if len(part) < passage:
            break
        h, power, size = part.astype(np.uint64) + np.uint64(1), _BASE, 1
        while size < ANCHOR_BYTES:
            h = h[:-size] * np.uint64(power) + h[size:]
            power, size = power * power % 2 ** 64, 2 * size
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        least = _sliding(h, width, np.minimum)  # by start of the window
        row = np.searchsorted(ends, np.arange(left, left + len(least)), side="right")
        least[np.arange(left, left + len(least)) + passage > ends[np.minimum(row, len(ends) - 1)]] = 0
        around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        chosen = np.flatnonzero(_sliding(around, width, np.maximum)[:len(h)] == h)
        chosen = chosen[(chosen + left >= a) & (chosen + left < a + _BLOCK)]
        places.append(chosen + left)
        hashes.append(h[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


def repeated_windows(pieces: np.ndarray, first: np.ndarray, last: np.ndarray, owner: np.ndarray,
                     passage: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each piece that also occurs in a piece of a smaller ``owner``.

    ``pieces`` is a matrix of bytes; windows of a piece may start from ``first`` to
    ``last``. A piece without a repeated window gets a first one beyond its last.
    """
    n, length = pieces.shape
    columns = np.ascontiguousarray(pieces.T)
    order, common = np.arange(n), np.zeros(n + 1, np.uint8)
    low, high = np.full(n, length), np.full(n, -1)
    for at in range(length - 1, -1, -1):
        symbols = columns[at][order]
        moved = np.argsort(symbols, kind="stable")
        order, symbols = order[moved], symbols[moved]
        same = np.flatnonzero(symbols[1:] == symbols[:-1])
        now = np.zeros(n + 1, np.uint8)
        if len(same):  # least common prefix between the old places of the two neighbours
            spans = np.stack([moved[same] + 1, moved[same + 1] + 1], axis=1).ravel()
            now[same + 1] = np.minimum.reduceat(common, spans)[::2] + 1
        common = now
        if at + passage <= length:
            starts = np.flatnonzero(common[:n] < passage)
            holds = (first[order] <= at) & (at <= last[order])
            owners = np.where(holds, owner[order], np.iinfo(np.int64).max)
            least = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.append(starts, n)))
            found = order[holds & (owners > least)]
            low[found] = at
            high[found] = np.maximum(high[found], at)
    return low, high


def _anchor_rows(shards: int, passage: int):
    """Anchors of (id, text) in packed rows, one for each shard and batch."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            places, hashes = anchors(data, ends, passage)
            owner = batch.column("id").to_numpy()[np.searchsorted(ends, places, side="right") - 1]
            shard = (hashes >> np.uint64(32)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            low, owner = hashes.astype(np.uint32)[order], owner[order]
            cuts = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                a, b = cuts[k], cuts[k + 1]
                yield pa.record_batch({"shard": pa.array([k], pa.int32()), "low": [low[a:b].tobytes()],
                                       "owner": [owner[a:b].tobytes()]})
    return rows


def _common_anchors(group: pa.Table) -> pa.Table:
    """Anchors of one shard that several documents have, with each of those documents."""
    shard = group.column("shard")[0].as_py()
    low = np.frombuffer(b"".join(group.column("low").to_pylist()), np.uint32)
    owner = np.frombuffer(b"".join(group.column("owner").to_pylist()), np.int64)
    order = np.argsort(low, kind="stable")
    low, owner = low[order], owner[order]
    starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
    keep = np.repeat(several, np.diff(np.append(starts, len(low))))
    return pa.table({"id": owner[keep], "anchor": (shard << 32) + low[keep].astype(np.int64)})


def _piece_rows(shards: int, passage: int):
    """Text around the anchors listed with each document."""
    before = passage - ANCHOR_BYTES
    size = before + passage

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            places, hashes = anchors(data, ends, passage)
            name = ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int64) << 32 | hashes.astype(np.uint32)
            row = np.searchsorted(ends, places, side="right") - 1
            wanted = np.zeros(len(places), bool)
            lists = batch.column("anchors")
            cuts = np.searchsorted(row, np.arange(len(batch) + 1))
            for k in range(len(batch)):
                wanted[cuts[k]:cuts[k + 1]] = np.isin(name[cuts[k]:cuts[k + 1]], lists[k].values.to_numpy())
            padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(passage, np.uint8)])
            ids = batch.column("id").to_numpy()
            keep = np.flatnonzero(wanted)
            for a in range(0, len(keep), _SHARD_PIECES):
                some = keep[a:a + _SHARD_PIECES]
                at, of = places[some], row[some]
                text = padded[at[:, None] + np.arange(size)]
                start = at - ends[of]
                yield pa.record_batch({
                    "anchor": name[some], "id": ids[of], "at": start - before,
                    "first": np.maximum(before - start, 0).astype(np.int32),
                    "last": np.minimum(before, ends[of + 1] - at + before - passage).astype(np.int32),
                    "piece": pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(some), [None, pa.py_buffer(
                        text.tobytes())]).cast(pa.binary())})
    return rows


def _repeat_rows(passage: int):
    """Repeated stretches (id, first, end) from pieces that come sorted by anchor."""
    def found(pieces: pa.Table) -> pa.RecordBatch:
        pieces = pieces.combine_chunks()
        text = np.frombuffer(b"".join(pieces.column("piece").to_pylist()), np.uint8).reshape(len(pieces), -1)
        ids, at = pieces.column("id").to_numpy(), pieces.column("at").to_numpy()
        low, high = repeated_windows(text, pieces.column("first").to_numpy(), pieces.column("last").to_numpy(), ids, passage)
        hit = high >= 0
        return pa.record_batch({"id": ids[hit], "first": (at + low)[hit], "end": (at + high)[hit] + passage})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            if sum(map(len, held)) >= _SHARD_PIECES:
                names = batch.column("anchor").to_numpy()
                cut = int(np.searchsorted(names, names[-1]))  # the last anchor may go on in the next batch
                if cut or held[:-1] and held[-2].column("anchor")[-1].as_py() != names[0]:
                    yield found(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
                    held = [batch.slice(cut)]
        if held:
            yield found(pa.Table.from_batches(held))
    return rows


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", passage: int = PASSAGE_BYTES) -> DataFrame:
    """Add ``repeats`` to each row (key, text): stretches (first, end) of bytes to remove.

    They are in order, may touch or overlap, and cover every string of ``passage`` bytes
    (20 to 130) that also starts in a row with a smaller key. Equal keys never count as
    smaller; rows that repeat a key are expected to repeat its text, and share their
    stretches. A null or shorter text has none; a row without key is left alone and
    removes nothing from others.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex}"  # stored by key once, so that no later join moves the texts
    (docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
     .repartition(buckets, "id").write.option("compression", "zstd").bucketBy(buckets, "id").saveAsTable(name))
    texts = spark.table(name)
    digests = texts.where(F.octet_length("text") >= passage).select("id", F.sha1("text").alias("digest"))
    copies = stored(digests.join(digests.groupBy("digest").agg(F.min("id").alias("original")), "digest")
                    .where("id > original").select("id").distinct(), "copies")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // _SHARD_BYTES + 1
    packed = (texts.where("id is not null").join(copies, "id", "left_anti")
              .mapInArrow(_anchor_rows(shards, passage), "shard int, low binary, owner binary"))
    common = (packed.groupBy("shard").applyInArrow(_common_anchors, "id bigint, anchor bigint")
              .groupBy("id").agg(F.collect_set("anchor").alias("anchors")))
    pieces = texts.join(common, "id").mapInArrow(
        _piece_rows(shards, passage), "anchor bigint, id bigint, at bigint, first int, last int, piece binary")
    spans = (pieces.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_repeat_rows(passage), "id bigint, first bigint, end bigint")
             .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("repeats")))
    none = F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("first"), F.octet_length("text").cast("bigint").alias("end")))
    marks = copies.select("id", F.lit(True).alias("copy"), none.alias("repeats")).union(
        spans.select("id", F.lit(False), "repeats"))
    return texts.join(marks, "id", "left").select(
        F.col("id").alias(key), F.col("text").alias(text), F.when(F.col("copy"), whole)
        .otherwise(F.coalesce("repeats", none)).alias("repeats"))


def removal_summary(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``kept``: n_bytes, n_removed, n_spans and sha256 of what is left without ``repeats``."""

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,sha256:string>")
    def summary(column: pa.Array, repeats: pa.Array) -> pa.Array:
        data, ends = text_bytes(column)
        cuts, flat = repeats.offsets.to_numpy(), repeats.values
        firsts, lasts = flat.field("first").to_numpy(), flat.field("end").to_numpy()
        made = []
        for k in range(len(column)):
            raw, kept, at, runs, removed = memoryview(data[ends[k]:ends[k + 1]]), hashlib.sha256(), 0, 0, 0
            for first, end in zip(firsts[cuts[k]:cuts[k + 1]].tolist(), lasts[cuts[k]:cuts[k + 1]].tolist()):
                end = min(end, len(raw))
                if first >= end:
                    continue
                if first > at or not runs:
                    kept.update(raw[at:first])
                    runs += 1
                    at = first
                removed += max(end - at, 0)
                at = max(at, end)
            kept.update(raw[at:])
            made.append((len(raw), removed, runs, kept.hexdigest()))
        n_bytes, n_removed, n_spans, digests = zip(*made) if made else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]
                                          + [pa.array(digests, pa.string())], ["n_bytes", "n_removed", "n_spans", "sha256"])

    return docs.withColumn("kept", summary(F.col(text), F.col("repeats")))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have."""
    found = removal_summary(find_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return found.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans",
                        F.col("kept.sha256").alias("kept_sha256"))
