"""Near-duplicate lines across documents, of which one stays.

Distinct lines are stored once, dealt by a hash. Each gets a MinHash signature from its
character shingles; lines that agree in a whole band of the signature are candidates.
Within a band, every line is first compared with two others, which joins most variants of
a line at little cost. Lines left over are compared with a few random members of the
band's largest component, then with all lines of their band that are not joined with them
yet, so that lines made from one template find their partners. Sketches rule out most
unlike pairs; the others are verified by the exact Jaccard similarity of their shingles, and
a distributed union-find joins the verified links. Everything is plain DataFrame work.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtrack.llm.common import connected_components, stored

SHINGLE_CHARS = 8
SIMILARITY = 0.8
BANDS = 8
BAND_ROWS = 3
SKETCH_WORDS = 16
RANDOM_MEMBERS = 8
#: Shingles handled in one row, which spares most of the cost of a row for each.
_IN_A_ROW = 8
#: The same where a row only holds the hashes. With twice as many, the JVM no longer compiles the code for a row.
_IN_AN_ARRAY = 32
#: Odd multiplier whose multiples spread the targets of the signature over all 64-bit values.
_SPREAD = 0x9E3779B97F4A7C15


def _signed(value: int) -> int:
    return (value + 2 ** 63) % 2 ** 64 - 2 ** 63


def units(line: Column) -> Column:
    """A line in two bytes a character, so that a shingle is found by its place alone.

    Store the result before comparing it; otherwise it may be made for every shingle.
    """
    return F.encode(line, "UTF-16BE")


def _hashed(lines: DataFrame, names: list[str], size: int, count: int) -> DataFrame:
    """Hashes of all shingles of ``lines`` (names, units) as (names, h0, h1, ...), ``count`` to a row.

    A last shingle may come repeatedly; a line shorter than a shingle is one shingle.
    """
    last = F.greatest(F.length("units") - 2 * size + 1, F.lit(1))
    parts = lines.select(*names, "units", last.alias("last"), F.explode(
        F.sequence(F.lit(1), last, F.lit(2 * count))).alias("at"))
    return parts.select(*names, *[
        F.xxhash64(F.substring(F.col("units"), F.least(F.col("at") + 2 * i, "last"), F.lit(2 * size))).alias(f"h{i}")
        for i in range(count)])


def _in_arrays(lines: DataFrame, names: list[str], size: int) -> DataFrame:
    """Hashes of all shingles of ``lines`` (names, units) as (names, hashes), with several rows for a long line."""
    return _hashed(lines, names, size, _IN_AN_ARRAY).select(
        *names, F.array(*[f"h{i}" for i in range(_IN_AN_ARRAY)]).alias("hashes"))


def _similarities(lines: DataFrame, names: list[str], size: int) -> DataFrame:
    """Similarity of two lines each as (names, similarity), from ``lines`` (names, side, units) with 0 and 1 as sides."""
    # Hashes made in plain columns and gathered cost a fraction of those made in a column lambda.
    of = lambda side: F.flatten(F.collect_list(F.when(F.col("side") == side, F.col("hashes"))))
    sets = _in_arrays(lines, [*names, "side"], size).groupBy(*names).agg(of(0).alias("set_a"), of(1).alias("set_b"))
    return sets.select(*names, (F.size(F.array_intersect("set_a", "set_b"))
                                / F.size(F.array_union("set_a", "set_b"))).alias("similarity"))


def _sides(pairs: DataFrame, names: list[str], a: str, b: str, called: str) -> DataFrame:
    """Both columns ``a`` and ``b`` of ``pairs`` below each other as (names, side, called)."""
    return pairs.select(*names, F.posexplode(F.array(a, b)).alias("side", called))


def with_similarity(pairs: DataFrame, a: str, b: str, size: int = SHINGLE_CHARS) -> DataFrame:
    """The Jaccard ``similarity`` of the character shingles of two lines in ``units``, in place of the lines.

    The other columns of ``pairs`` tell the pairs apart. Shingles are told apart by 64-bit hashes.
    """
    names = [c for c in pairs.columns if c not in (a, b)]
    return _similarities(_sides(pairs, names, a, b, "units"), names, size)


def signatures(lines: DataFrame, size: int = SHINGLE_CHARS) -> DataFrame:
    """MinHash signatures of ``lines`` (name, units) as (name, bands), with a hash for each band.

    The signature holds, for each of a row of fixed targets, the shingle hash that
    differs from it in the lowest bits only; a set's closest element is as likely to be
    any other, which is what a random order of all shingles would give.
    """
    least = _hashed(lines, ["name"], size, _IN_A_ROW).groupBy("name").agg(*[
        F.min(F.least(*[F.col(f"h{i}").bitwiseXOR(F.lit(_signed(k * _SPREAD))) for i in range(_IN_A_ROW)])).alias(f"m{k}")
        for k in range(BANDS * BAND_ROWS)])
    return least.select("name", F.array(*[
        F.xxhash64(F.lit(b), *[f"m{b * BAND_ROWS + r}" for r in range(BAND_ROWS)]) for b in range(BANDS)]).alias("bands"))


def shared_bands(lines: DataFrame, size: int = SHINGLE_CHARS) -> DataFrame:
    """Every band that several of ``lines`` share, with each of them: (key, name, before, first, sharing).

    ``before`` and ``first`` are two of the other lines, ``sharing`` is the number of all.
    Lines that share the next band too stand side by side.
    """
    bands = signatures(lines, size).select("name", F.posexplode("bands").alias("band", "key"), "bands")
    bands = bands.select("name", "key", F.hash(F.get("bands", (F.col("band") + 1) % BANDS)).alias("next"))
    order = Window.partitionBy("key").orderBy("next", "name")
    return bands.select("key", "name", F.lag("name").over(order).alias("before"), F.first("name").over(order).alias("first"),
                        F.count("*").over(Window.partitionBy("key")).alias("sharing")).where("sharing > 1")


def sketches(lines: DataFrame, size: int = SHINGLE_CHARS) -> DataFrame:
    """Each of ``lines`` (name, units) as (name, sketch): its number of shingles, and bits that each of them flips."""
    # An array for each line tells its shingles apart at less cost than grouping all of them by line and hash.
    hashed = _in_arrays(lines, ["name"], size).groupBy("name").agg(
        F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("hashes")).select("name", F.explode("hashes").alias("hash"))
    bit = F.expr("shiftleft(1L, int(shiftrightunsigned(hash, 8) & 63))")
    words = hashed.groupBy("name", F.col("hash").bitwiseAND(F.lit(SKETCH_WORDS - 1)).alias("word")).agg(
        F.count("*").alias("n"), F.bit_xor(bit).alias("bits"))
    made = words.groupBy("name").agg(F.sum("n").alias("n"), *[
        F.bit_xor(F.when(F.col("word") == k, F.col("bits")).otherwise(F.lit(0))).alias(f"w{k}") for k in range(SKETCH_WORDS)])
    return made.select("name", F.struct("n", *[f"w{k}" for k in range(SKETCH_WORDS)]).alias("sketch"))


def _possible(a: Column, b: Column, least: float) -> Column:
    """False only if two sketches prove a similarity below ``least``: each unequal bit is a shingle of one line only."""
    unequal = sum(F.bit_count(a[f"w{k}"].bitwiseXOR(b[f"w{k}"])) for k in range(SKETCH_WORDS))
    return unequal <= (a["n"] + b["n"]) * ((1 - least) / (1 + least)) + 1e-6


def _ordered(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def near_pairs(shared: DataFrame, drawn: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of each line with two others of its band, which are all pairs of up to three lines.

    Only pairs whose sketches in ``drawn`` rule out a similarity of ``least`` are left out.
    """
    pairs = shared.where("before is not null").select("name", F.explode(F.array_distinct(F.array("before", "first"))).alias("other"))
    of = lambda side: drawn.select(F.col("name").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    pairs = pairs.select(*_ordered("name", "other")).distinct().join(of("a"), "a").join(of("b"), "b")
    return pairs.where(_possible(F.col("sketch_a"), F.col("sketch_b"), least)).select("a", "b")


def unjoined_lines(shared: DataFrame, groups: DataFrame, drawn: DataFrame) -> DataFrame:
    """Lines of the bands that hold several components of ``groups`` (node, component).

    The result is (key, name, component, sketch, main); ``main`` marks the lines of the
    component that is most frequent in the band. Bands of up to three lines are left
    out, as all of their pairs have been compared.
    """
    lines = (shared.where("sharing > 3").select("key", "name").join(groups.withColumnRenamed("node", "name"), "name", "left")
             .withColumn("component", F.coalesce("component", "name")))
    mixed = lines.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    return stored(lines.join(mixed, "key").join(drawn, "name").select(
        "key", "name", "component", "sketch", (F.col("component") == F.col("largest")).alias("main")), "band-lines")


def random_pairs(lines: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of each line outside its band's main component with a few random lines of that component.

    A line that is like many of them is joined here, and need not be paired with each.
    """
    member = F.struct("name", "sketch")
    drawn = lines.where("main").groupBy("key").agg(F.array_distinct(F.array(*[
        F.min_by(member, F.xxhash64(F.lit(k), "name")) for k in range(RANDOM_MEMBERS)])).alias("members"))
    pairs = lines.where("not main").join(drawn, "key").select("name", "sketch", F.explode("members").alias("other"))
    return pairs.where(_possible(F.col("sketch"), F.col("other.sketch"), least)).select(*_ordered("name", "other.name")).distinct()


def pairs_between(lines: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """All pairs (a, b) of ``unjoined_lines`` that share a band and lie in different components.

    Only pairs whose sketches rule out a similarity of ``least`` are left out. The lines of
    the main component of a band are not paired among themselves, so that a band full of
    variants of one line costs little.
    """
    one, other = lines.where("not main").alias("one"), lines.alias("other")
    return one.join(other, F.expr("one.key = other.key and one.component != other.component"
                                  " and (other.main or one.name > other.name)")
                    & _possible(F.col("one.sketch"), F.col("other.sketch"), least)).select(
        *_ordered("one.name", "other.name")).distinct()


def verified(pairs: DataFrame, lines: DataFrame, size: int = SHINGLE_CHARS, least: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (a, b) of ``lines`` (name, units) whose exact similarity is at least ``least``."""
    # Dealt by pair, so that a line with many partners does not leave all of their comparisons to one task.
    found = _sides(pairs, ["a", "b"], "a", "b", "name").join(lines, "name").repartition("a", "b")
    return _similarities(found, ["a", "b"], size).where(F.col("similarity") >= least).select("a", "b")


def line_groups(lines: DataFrame, size: int = SHINGLE_CHARS, least: float = SIMILARITY) -> DataFrame:
    """Components (node, component) of distinct ``lines`` (name, units) under all verified links within bands.

    Few comparisons join most variants of a line. Then all pairs not yet joined are compared.
    """
    shared = stored(shared_bands(lines, size), "shared-bands")
    drawn = stored(sketches(lines.join(shared.select("name").distinct(), "name", "left_semi"), size), "line-sketches")
    compared = stored(near_pairs(shared, drawn, least), "line-pairs")
    groups = connected_components(verified(compared, lines, size, least))
    for pairs in (random_pairs, pairs_between):
        rest = stored(pairs(unjoined_lines(shared, groups, drawn), least).join(compared, ["a", "b"], "left_anti"), "line-pairs")
        groups = connected_components(verified(rest, lines, size, least).union(groups.select("node", "component")))
        compared = compared.union(rest)
    return groups


def deduplicated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_CHARS,
                       least: float = SIMILARITY) -> DataFrame:
    """Every line of ``docs`` as (key, line_no, component, kept).

    Lines are separated by line feeds and numbered from 0. Lines in one ``component``
    are equal or linked by a Jaccard similarity of at least ``least``; of each, only the
    one with the smallest key and number is ``kept``, and only once if a row of ``docs`` is
    repeated. Null keys come last. Blank lines are layout, not content: they have no
    component and are all kept. A null text has no line.
    """
    spark = docs.sparkSession
    lines = docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    named = lines.withColumn("name", F.when(F.trim("line") != "", F.xxhash64("line")))
    table, buckets = f"lines_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored by name once, so that neither the signatures nor the comparison move the lines again.
    (named.where("name is not null").groupBy("name").agg(F.min("line").alias("line"))
     .select("name", units(F.col("line")).alias("units")).write
     .option("compression", "zstd").bucketBy(buckets, "name").saveAsTable(table))
    groups = line_groups(spark.table(table), size, least).withColumnRenamed("node", "name")
    placed = named.select("key", "line_no", "name").join(groups, "name", "left").select(
        "key", "line_no", F.coalesce("component", "name").alias("component"), F.monotonically_increasing_id().alias("row"))
    placed = stored(placed, "placed-lines")
    # Heads are joined by row, not by component, so that a component with many lines is no hot key.
    heads = placed.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("key").isNull().alias("last"), "key", "line_no", "row")).alias("head"))
    placed = placed.join(heads.select(F.col("head.row").alias("row"), F.lit(True).alias("heads")), "row", "left")
    return placed.select(F.col("key").alias(key), "line_no", "component",
                         (F.col("component").isNull() | F.col("heads").isNotNull()).alias("kept"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of the documents stay when near-duplicate lines are kept once."""
    return deduplicated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
