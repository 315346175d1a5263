"""Token ids of documents in compact binary files.

Ids are stored in blocks by patched frame of reference: the smallest id of a block
is subtracted, the rest is packed at the bit width that a set share of the block's
ids fits, and the few larger ones stand in an exception list. A file holds

    header       magic, documents, ids, blocks, ids a block, partition, number in the partition
    documents    keys (int64), whether the key is null (uint8), number of ids (int64)
    index        byte offset of every block (int64), so that any block can be read alone
    blocks       minimum, width, exceptions, then positions and values of the
                 exceptions (uint32 each) and the packed ids
    line feed

All numbers are little-endian. Documents follow each other in ascending order of
their key within a file and across files in the order of (partition, number).
"""

from __future__ import annotations

import array
import functools
import os
import re
import struct
import threading
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtrack.llm.common import shared_folder

END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
BLOCK_IDS = 4096
FILE_IDS = 1 << 22
PACKED_SHARE = 0.95
_MAGIC = b"TIDPFOR1"
_HEADER = struct.Struct("<8sqqqqqq")
_BLOCK = struct.Struct("<III")
_CACHED_WORDS = 1_000_000
_WORDS_IN_A_ROW = 4096
_IDLE_SECONDS = 2.0


def pack_block(ids: np.ndarray, share: float = PACKED_SHARE) -> bytes:
    """One block of uint32 ids; ``share`` of them set the packed width."""
    low = ids.min()
    rest = ids - low
    width = int(np.partition(rest, k := int(share * (len(rest) - 1)))[k]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return b"".join([_BLOCK.pack(low, width, len(over)), over.astype("<u4").tobytes(),
                     rest[over].astype("<u4").tobytes(), np.packbits(bits, bitorder="little").tobytes()])


def unpack_block(data: memoryview, n: int) -> np.ndarray:
    """The ``n`` ids of a block that starts at the beginning of ``data``."""
    low, width, over = _BLOCK.unpack_from(data)
    at = _BLOCK.size
    where = np.frombuffer(data, "<u4", over, at)
    what = np.frombuffer(data, "<u4", over, at + 4 * over)
    packed = np.frombuffer(data, np.uint8, (n * width + 7) // 8, at + 8 * over)
    room = 16 if width <= 16 else 32
    bits = np.zeros((n, room), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view(f"<u{room // 8}").ravel().astype(np.uint32)
    rest[where] = what
    return rest + np.uint32(low)


def pack_file(keys: list[int | None], sizes: list[int], ids: np.ndarray, partition: int, number: int) -> bytes:
    blocks = [pack_block(ids[a:a + BLOCK_IDS]) for a in range(0, len(ids), BLOCK_IDS)]
    header = _HEADER.pack(_MAGIC, len(keys), len(ids), len(blocks), BLOCK_IDS, partition, number)
    first = len(header) + 17 * len(keys) + 8 * len(blocks)
    index = first + np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join([header, np.array([k or 0 for k in keys], "<i8").tobytes(),
                     np.array([k is None for k in keys], np.uint8).tobytes(), np.array(sizes, "<i8").tobytes(),
                     index.astype("<i8").tobytes(), *blocks, b"\n"])


def unpack_file(data: bytes) -> tuple[int, int, list[int | None], np.ndarray, np.ndarray]:
    """Partition, number in it, document keys, their numbers of ids, and all ids of a file."""
    magic, docs, total, blocks, size, partition, number = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    at = _HEADER.size
    keys = np.frombuffer(data, "<i8", docs, at)
    null = np.frombuffer(data, np.uint8, docs, at + 8 * docs)
    sizes = np.frombuffer(data, "<i8", docs, at + 9 * docs)
    index = np.frombuffer(data, "<i8", blocks, at + 17 * docs)
    ids = [unpack_block(memoryview(data)[a:], min(size, total - k * size)) for k, a in enumerate(index.tolist())]
    return (partition, number, [None if x else k for k, x in zip(keys.tolist(), null.tolist())], sizes,
            np.concatenate(ids) if ids else np.zeros(0, np.uint32))


def file_size(data: bytes) -> tuple[int, int, int]:
    """Partition, number in it and how many ids a file holds, from its header alone."""
    _, _, total, _, _, partition, number = _HEADER.unpack_from(data)
    return partition, number, total


class Encoder:
    """Ids of whole texts by the ``tokenizers`` library, with a memory for words.

    The vocabulary splits text before every white space that follows other
    characters, and before punctuation that follows a letter or digit. So a text's ids
    are those of its words in a row, and a word needs encoding only once. Texts with
    rare kinds of white space or with special tokens, which may be split elsewhere, are
    encoded in one piece.
    """

    _WORD = re.compile(r"[ \t\n\r]*+[A-Za-z0-9À-ÖØ-öø-ɏ]++(?![^ \t\n\r!-/:-@\[-`{-~])"
                       r"|[ \t\n\r]*+[^ \t\n\r]++|[ \t\n\r]++")
    _WHOLE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]|<\\|")

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        #: Ids of each word; None if texts with it are encoded in one piece.
        self.known: dict[str, bytes | None] = {}
        # A byte-level token is written with one character for each of its bytes.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = len(token)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array.array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded_in_a_row(self, words: list[str]) -> list[bytes]:
        """Ids of words that start with a space and end without one, from one call for all."""
        ids = self._encoded(["".join(words)])[0]
        token_ends = np.cumsum(self.token_bytes[np.frombuffer(ids, np.uint32)])
        word_ends = np.cumsum([len(w.encode()) for w in words])
        cuts = [0, *(4 * np.searchsorted(token_ends, word_ends) + 4).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian uint32 ids of each text."""
        words = list(map(self._WORD.findall, texts))
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        if self._WHOLE.search("\n".join(new)):
            odd = set(filter(self._WHOLE.search, new))
            self.known.update(dict.fromkeys(odd))
            new -= odd
        spaced = [w for w in new if w[0] == " " and not w[-1].isspace()]
        for a in range(0, len(spaced), _WORDS_IN_A_ROW):
            row = spaced[a:a + _WORDS_IN_A_ROW]
            self.known.update(zip(row, self._encoded_in_a_row(row)))
        others = list(new.difference(spaced))
        self.known.update(zip(others, self._encoded(others)))
        return list(map(self._ids_of, texts, words))

    def _ids_of(self, text: str, words: list[str]) -> bytes:
        try:
            return b"".join(map(self.known.__getitem__, words))
        except TypeError:  # one of the words has no ids of its own
            return self._encoded([text])[0]


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of this process: tasks that follow each other in one worker share its known words."""
    return Encoder(vocabulary)


class _Forgetting:
    """Gives the encoder's memory back once this process has not encoded for a while, as other jobs may need it."""

    timer: threading.Timer | None = None

    @classmethod
    def cancel(cls) -> None:
        if cls.timer is not None:
            cls.timer.cancel()

    @classmethod
    def start(cls) -> None:
        cls.cancel()
        cls.timer = threading.Timer(_IDLE_SECONDS, encoder.cache_clear)
        cls.timer.daemon = True
        cls.timer.start()


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode whole texts and write the ids, in ascending order of ``key``, to files in ``folder``.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. ``end_id`` closes every
    document. Null texts count as empty, null keys come first, repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _Forgetting.cancel()
        encode, partition, number = encoder(shared.value).encode, TaskContext.get().partitionId(), 0
        end = struct.pack("<I", end_id)
        keys, sizes, parts, total = [], [], [], 0

        def packed() -> pa.RecordBatch:
            return pa.record_batch({"file": [pack_file(
                keys, sizes, np.frombuffer(b"".join(parts), "<u4"), partition, number)[:-1]]})

        for batch in batches:
            for a in range(0, len(batch), 256):
                some = batch.slice(a, 256)
                for k, ids in zip(some.column("key").to_pylist(), encode(some.column("text").to_pylist())):
                    keys.append(k)
                    sizes.append(len(ids) // 4 + 1)
                    parts += [ids, end]
                    total += sizes[-1]
                    if total >= FILE_IDS:
                        yield packed()
                        keys, sizes, parts, total, number = [], [], [], 0, number + 1
        if keys:
            yield packed()
        _Forgetting.start()

    ordered = (docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    # Spark's text sink writes the bytes as they are and adds the closing line feed.
    (ordered.mapInArrow(files, "file binary").select(F.col("file").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """Documents of the token files in ``folder``: key, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` is the number of ids of all documents before it. ``ids_crc32`` covers
    the ids as little-endian unsigned 32-bit integers.
    """
    kind = "partition bigint, number bigint, key bigint, within bigint, n_tokens bigint, ids_crc32 bigint"
    kind += ", ids array<bigint>" if ids else ""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                if not len(data := file.as_py()):
                    continue
                partition, number, keys, sizes, all_ids = unpack_file(data)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                raw = memoryview(all_ids.astype("<u4").tobytes())
                columns = {"partition": np.full(len(keys), partition), "number": np.full(len(keys), number),
                           "key": pa.array(keys, pa.int64()), "within": ends[:-1], "n_tokens": sizes,
                           "ids_crc32": np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], np.int64)}
                if ids:
                    columns["ids"] = pa.ListArray.from_arrays(ends.astype(np.int32), all_ids.astype(np.int64))
                yield pa.record_batch(columns)

    def read_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [file_size(file.as_py()) for file in batch.column("content") if len(file.as_py())]
            yield pa.record_batch({name: pa.array([h[k] for h in heads], pa.int64())
                                   for k, name in enumerate(("partition", "number", "size"))})

    stored_files = spark.read.format("binaryFile").load(folder).select("content")
    found = stored_files.mapInArrow(read, kind)
    files = stored_files.mapInArrow(read_sizes, "partition bigint, number bigint, size bigint")
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("partition", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return found.join(starts, ["partition", "number"]).select(
        "key", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * ids)


def vocabulary_text(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary file; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def documents_as_token_files(docs: DataFrame) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files, read them back and describe every document."""
    folder = shared_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, vocabulary_text())
    return read_token_files(docs.sparkSession, folder, ids=False).withColumnRenamed("key", "doc_id")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, places and checksums of all documents as read back from their token files."""
    return documents_as_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
