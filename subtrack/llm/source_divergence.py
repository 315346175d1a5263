"""How the vocabulary of each source differs from that of its language.

A term's share in a group of documents is smoothed and held as a whole number of
billionths, so that all results are exact. The divergence of two shares is their squared
difference over their sum. Two questions are answered for each source of a language: how
far is it from every other source, and which terms does it use most beyond the language?

The second one needs no ranking of all terms. Terms that are equally frequent in the source
and in the language form a cell and have the same divergence, so it is worked out once for
each cell. Cells of equal value are merged and ranked by how many terms lie above them, and
only the first are opened to put their terms in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtrack.llm.common import byte_classes, stored, text_bytes, words_in_blocks

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
#: Terms have ASCII letters and everything beyond ASCII.
_CLASSES = byte_classes([*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)])
_HELD_TERMS = 1 << 19
_BLOCK = 1 << 16


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and number of documents ``docs`` of every term in each (lang, source) of ``docs``."""

    def flushed(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()),
                "term": pa.array(n.keys(), pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                "docs": pa.array(map(docs.__getitem__, n), pa.int64())})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for group, a, b in zip(groups, ends[:-1], ends[1:]):
                n, docs = held.setdefault(group, (Counter(), Counter()))
                here: set[bytes] = set()
                for terms in words_in_blocks(data[a:b].tobytes(), _CLASSES):
                    n.update(terms)
                    here.update(terms)
                docs.update(here)
            if sum(len(n) for n, _ in held.values()) > _HELD_TERMS:
                yield from flushed(held)
                held = {}
        yield from flushed(held)

    return (docs.mapInArrow(counted, "lang string, source string, term string, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences among ``terms`` terms, in billionths."""
    return F.lit(1) + F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                                      (total + 2 * terms).cast("decimal(20,0)"))


def _shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``share`` for arrays, by long division in three steps of a thousand, which never leaves 64 bits."""
    rest, made, whole = n + 2, np.zeros(n.shape, np.int64), total + 2 * terms
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        made = made * 1000 + digit
    return made + 1


def _pair_sums(counts: DataFrame, sizes: dict[str, tuple[list[str], np.ndarray, int]]) -> DataFrame:
    """Divergence of every two sources, summed over the rows (lang, sources, ns) of ``counts``."""
    shared = counts.sparkSession.sparkContext.broadcast(sizes)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs.tolist()):
                names, total, terms = shared.value[lang]
                made = totals.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                place = {name: k for k, name in enumerate(names)}
                rows = batch.filter(pa.array(langs == lang))
                step = max(_BLOCK // len(names), 1)
                for a in range(0, len(rows), step):
                    some = rows.slice(a, step)
                    sources = some.column("sources")
                    of = np.repeat(np.arange(len(some)), np.diff(sources.offsets.to_numpy()))
                    n = np.zeros((len(names), len(some)), np.int64)
                    n[[place[x] for x in sources.flatten().to_pylist()], of] = some.column("ns").flatten().to_numpy()
                    p = _shares(n, total[:, None], terms)
                    for k in range(len(names) - 1):
                        apart = p[k + 1:] - p[k]
                        made[k, k + 1:] += (apart * apart // (p[k + 1:] + p[k])).sum(axis=1)
        for lang, made in totals.items():
            names = np.array(shared.value[lang][0], dtype=object)
            one, other = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pa.record_batch({
                "lang": pa.array([lang] * len(one), pa.string()), "source": pa.array(names[one], pa.string()),
                "item": pa.array(names[other], pa.string()), "value": (made + made.T)[one, other]})

    return (counts.mapInArrow(summed, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def leading_terms(terms: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` terms of each (lang, source) that it uses beyond its language, by divergence.

    ``terms`` has n occurrences of a term in the source and of_lang in the language, whose
    sums over all terms are total and lang_total; the language has n_terms terms.
    """
    cell = ("lang", "source", "n", "of_lang")
    cells = terms.groupBy(*cell).agg(F.count("*").alias("terms"), *[F.first(c).alias(c) for c in ("total", "lang_total", "n_terms")])
    p, q = share(F.col("n"), F.col("total"), F.col("n_terms")), share(F.col("of_lang"), F.col("lang_total"), F.col("n_terms"))
    valued = stored(cells.select(*cell, "terms", p.alias("p"), q.alias("q")).where("p > q").select(
        *cell, "terms", F.expr("(p - q) * (p - q) div (p + q)").alias("value")), "term-cells")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    merged = (valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
              .withColumn("at", F.row_number().over(by_value)).where(F.col("at") <= top))
    above = F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    opened = merged.withColumn("above", F.coalesce(above, F.lit(0))).where(F.col("above") < top)
    wanted = valued.join(opened.select("lang", "source", "value"), ["lang", "source", "value"]).select(*cell, "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (terms.join(wanted, list(cell)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "source", F.col("term").alias("item"), "value", "rank"))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare every source of a language with its other sources and with the language.

    Returns lang, source, part, item, value and rank. Part ``pair`` has the divergence from
    every other source, part ``term`` the ``top`` terms that the source uses more than its
    language. Larger values come first, equal ones by item. Terms count from
    ``least_documents`` documents of their language on; repeated rows are documents of their
    own. Null texts, languages and sources are empty ones. Other columns are ignored. The
    sources of a language are listed in the driver and in every task; their pairs, which are
    the result, are many more.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    groups = rows.select("lang", "source").distinct()
    counts = stored(
        term_counts(rows).groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("of_lang"), F.collect_list("source").alias("sources"),
            F.collect_list("n").alias("ns")).where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    terms = counts.select("lang", "term", "of_lang", F.explode(F.arrays_zip("sources", "ns")).alias("of")).select(
        "lang", F.col("of.sources").alias("source"), "term", F.col("of.ns").alias("n"), "of_lang")
    in_lang = counts.groupBy("lang").agg(F.sum("of_lang").alias("lang_total"), F.count("*").alias("n_terms"))
    sizes = stored(groups.join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(in_lang, "lang", "left").fillna(0), "source-sizes")

    by_lang: dict[str, tuple[list[str], list[int], int]] = {}
    for r in sizes.orderBy("lang", "source").collect():
        names, totals, _ = by_lang.setdefault(r["lang"], ([], [], r["n_terms"]))
        names.append(r["source"])
        totals.append(r["total"])
    known = {name: (names, np.array(totals), n) for name, (names, totals, n) in by_lang.items()}
    sums = _pair_sums(counts.select("lang", "sources", "ns"), known)
    every = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (every.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
             .withColumn("rank", F.row_number().over(order)))
    found = leading_terms(terms.join(sizes, ["lang", "source"]), top)
    columns = ("item", "value", "rank")
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), *columns)
            .union(found.select("lang", "source", F.lit("term").alias("part"), *columns)))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
