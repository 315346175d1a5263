"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through an embedding: a fingerprint becomes the vector
of bit counts of its 32 two-bit segments. The Manhattan distance of two vectors
never exceeds the number of differing bits, so fingerprints whose vectors are
farther apart than the limit cannot match. Two vectors within distance 2 have a
common grid cell at distance 1 or less from both. Every distinct fingerprint
therefore registers in its own cell and the adjacent ones, and only those that
meet another one there are verified bit by bit.

Verification uses the same idea on the bits themselves: fingerprints that differ
in two bits or fewer share a value within one bit of both, and all that share
such a value match each other. Linking each to the next one there finds every
match through a chain, so a large group of variants never turns into all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtrack.llm.common import connected_components, stored, text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_BLOCK = 1 << 14
_ASCII_UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 text: a bit is set if it is in over half of the shingles' hashes."""
    words = text.translate(_ASCII_UPPER_TO_LOWER).split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    counts = np.zeros(64, np.int64)
    for a in range(0, n, _BLOCK):
        part = words[a:a + _BLOCK + shingle_words - 1] if n > 1 else words
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if n > 1 else [b" ".join(part)]
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
        counts += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of every whole text as a signed long ``fingerprint``; null and blank texts get 0."""

    @F.arrow_udf("bigint")
    def fingerprints(column: pa.Array) -> pa.Array:
        data, ends = text_bytes(column)
        made = [text_fingerprint(data[a:b].tobytes(), shingle_words) for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(np.array(made, np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprints(F.col(text)))


def _meeting(prints: DataFrame, places: F.Column) -> DataFrame:
    """(fingerprint, previous, following) for every place a fingerprint shares with others."""
    order = Window.partitionBy("place").orderBy("fingerprint")
    return (prints.select("fingerprint", F.explode(places).alias("place"))
            .select("fingerprint", F.lag("fingerprint").over(order).alias("previous"),
                    F.lead("fingerprint").over(order).alias("following")))


def matching_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within two bits of each other."""
    # Two bits a segment hold its count: 0, 1 or 2. Flipping the low bit or both moves it by one.
    ones, twos = "(fingerprint & 6148914691236517205L)", "(shiftrightunsigned(fingerprint, 1) & 6148914691236517205L)"
    counted = prints.withColumn("cell", F.expr(f"({ones} ^ {twos}) | shiftleft({ones} & {twos}, 1)"))
    held = "(shiftrightunsigned(cell, i) & 3)"
    cells = F.expr(f"""concat(array(cell),
        transform(filter(sequence(0, 62, 2), i -> {held} < 2), i -> cell ^ shiftleft(1L, i)),
        transform(filter(sequence(0, 62, 2), i -> {held} > 0), i -> cell ^ shiftleft(3L, i)))""")
    near = (_meeting(counted, cells).where("previous is not null or following is not null")
            .select("fingerprint").distinct())
    flips = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    return (_meeting(near, flips).where("previous is not null")
            .select(F.col("fingerprint").alias("a"), F.col("previous").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Group the rows of ``docs`` by their ``fingerprint``.

    Adds ``group``, which numbers the groups of rows joined by fingerprints within
    ``max_bits`` (0 or 2) of each other, and ``component``, the smallest ``key`` in the
    group. Repeated rows stay and share their group; a null key names a component only
    if all keys of its group are null. Other columns pass through; pass only those needed.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    docs = stored(docs.drop("group", "component"), "fingerprints")
    groups = stored(docs.groupBy("fingerprint").agg(F.min(key).alias("least")), "fingerprint-groups")
    if max_bits:
        joined = connected_components(matching_fingerprints(groups.select("fingerprint")))
        groups = groups.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        groups = groups.withColumn("group", F.coalesce("component", "fingerprint"))
    else:
        groups = groups.withColumn("group", F.col("fingerprint"))
    heads = groups.groupBy("group").agg(F.min("least").alias("component"))
    return docs.join(groups.select("fingerprint", "group").join(heads, "group"), "fingerprint")


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest ``key`` of each near-duplicate group, one only if rows repeat."""
    marked = stored(with_fingerprint(docs, text, shingle_words)
                    .withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    grouped = near_duplicates(marked.select("row_number", "fingerprint", F.col(key).alias("key")), "key", max_bits)
    first = F.min(F.struct(F.col("key").isNull(), "key", "row_number"))
    heads = grouped.groupBy("group").agg(first.alias("head")).select("head.row_number")
    return marked.join(heads, "row_number", "left_semi").select(*docs.columns)


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(with_fingerprint(docs).drop("text")).select(
        "doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))
