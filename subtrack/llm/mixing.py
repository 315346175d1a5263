"""Mixtures of sources by target weights.

The weights form a tree: domains share the token budget, languages share what their
domain gets, sources what their language gets. A source can give no more than its
tokens times the allowed number of epochs. What it cannot give goes to its siblings in
proportion to their weights, and only what they cannot take either goes up one level.

A source's share is then filled from seeded epochs: each epoch puts all documents in
an order of its own, the epochs follow each other, and documents are taken from the
front until the budget is spent. Whole epochs need no order. In the last one the
documents are first counted in small ranges of their random position; all ranges
before the one where the budget ends are taken whole, and only the documents of that
single range are put in order, however large the source is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtrack.llm.common import stored

LEVELS = ("domain", "lang", "source")
SEED = 20240229
RANGES = 4096
_POSITIONS = 1 << 40
#: Target weights of the standard mixture; a name that is missing at its level weighs 1.
WEIGHTS = {("web",): 3.0, ("books",): 2.0, ("forums",): 1.0,
           ("web", "en"): 2.0, ("books", "en"): 2.0, ("forums", "en"): 2.0}
BUDGET_SHARE = 0.8
EPOCHS = 2

Path = tuple[str | None, ...]


def _shares(budget: float, weights: Mapping[Path, float], limits: Mapping[Path, float]) -> dict[Path, float]:
    """Split ``budget`` by weight; what is over a limit is split again among the others."""
    given, open_ = {}, dict(weights)
    while open_:
        total = sum(open_.values())
        full = {k for k, w in open_.items() if total <= 0 or budget * w / total >= limits[k]}
        if not full:
            return given | {k: budget * w / total for k, w in open_.items()}
        if total <= 0:
            return given | dict.fromkeys(open_, 0.0)
        for k in full:
            given[k] = limits[k]
            budget -= limits[k]
            del open_[k]
        budget = max(budget, 0.0)
    return given


def leaf_budgets(tokens: Mapping[Path, int], budget: float, weights: Mapping[Path, float],
                 epochs: int) -> dict[Path, float]:
    """Token budget of every leaf of the tree, given the ``tokens`` each holds.

    ``weights`` maps a path (domain), (domain, lang) or (domain, lang, source) to its
    weight among its siblings, 1 if missing. The budgets add up to ``budget``, or to
    all that ``epochs`` epochs hold if that is less.
    """
    limits: dict[Path, float] = {}
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            limits[leaf[:depth]] = limits.get(leaf[:depth], 0) + n * epochs
    given = {(): min(budget, limits.get((), 0))}
    for depth in range(len(next(iter(tokens), ()))):
        below: dict[Path, dict[Path, float]] = {}
        for node in limits:
            if len(node) == depth + 1:
                below.setdefault(node[:-1], {})[node] = weights.get(node, 1.0)
        for parent, children in below.items():
            given |= _shares(given[parent], children, limits)
    return {leaf: given[leaf] for leaf in tokens}


def mix(docs: DataFrame, weights: Mapping[Path, float], budget_share: float, epochs: int = 1, seed: int = SEED,
        levels: tuple[str, ...] = LEVELS, tokens: str = "n_tokens", key: str = "doc_id") -> DataFrame:
    """Select rows of ``docs`` so that the leaves under ``levels`` follow the target weights.

    The budget is ``budget_share`` of all tokens. The result has the selected rows and
    the ``epoch`` (from 1) each was taken in; a row comes back once for every epoch. A
    leaf gets as many documents as fit its budget whole. Null level values are leaves of
    their own; null token counts are 0 and such rows, costing nothing, go with the rows
    around them. Rows with equal keys keep the order of all their columns. The tree has a
    node for each source, not for each document, and is small enough for the driver.
    """
    size = F.coalesce(F.col(tokens), F.lit(0))
    leaves = docs.groupBy(*levels).agg(F.sum(size).alias("n"), F.count("*").alias("rows")).collect()
    held = {tuple(r[c] for c in levels): r["n"] for r in leaves}
    budgets = leaf_budgets(held, budget_share * sum(held.values()), weights, epochs)
    plan = [(*leaf, int(budgets[leaf] // n) if n else 1, int(budgets[leaf] % n) if n else 0)
            for leaf, n in held.items()]
    leaf = [f"leaf{k}" for k in range(len(levels))]
    kinds = ", ".join(f"{a} {docs.schema[c].dataType.simpleString()}" for a, c in zip(leaf, levels))
    plan = docs.sparkSession.createDataFrame(plan, f"{kinds}, whole int, rest bigint")
    ranges = max(RANGES, max((r["rows"] for r in leaves), default=0) // 10_000)

    rows = docs.drop("epoch").select(F.struct("*").alias("row"), *[F.col(c).alias(f"of_{a}") for a, c in zip(leaf, levels)],
                                     size.alias("size"), F.col(key).alias("key"))
    placed = (rows.join(F.broadcast(plan), [F.col(f"of_{a}").eqNullSafe(F.col(a)) for a in leaf])
              .withColumn("at", F.pmod(F.xxhash64(F.lit(seed), F.col("whole") + 1, "key"), F.lit(_POSITIONS)))
              .withColumn("range", F.expr(f"at div {_POSITIONS // ranges + 1}")))
    whole = placed.where("whole > 0").select("row.*", F.explode(F.sequence(F.lit(1), "whole")).alias("epoch"))

    split = placed.where("rest > 0")
    order = Window.partitionBy(*leaf)
    upto = F.sum("n").over(order.orderBy("range").rowsBetween(Window.unboundedPreceding, 0))
    last = stored(split.groupBy(*leaf, "rest", "range").agg(F.sum("size").alias("n"))
                  .withColumn("before", upto - F.col("n")).where("before <= rest and before + n > rest")
                  .select(*[F.col(a).alias(f"last_{a}") for a in leaf], F.col("range").alias("last"), "before"),
                  "last-ranges")  # one row a leaf
    split = split.join(F.broadcast(last), [F.col(a).eqNullSafe(F.col(f"last_{a}")) for a in leaf])
    running = F.sum("size").over(order.orderBy("at", "key", "row").rowsBetween(Window.unboundedPreceding, 0))
    edge = split.where("range = last").withColumn("upto", F.col("before") + running).where("upto <= rest")
    last_epoch = (F.col("whole") + 1).alias("epoch")
    return whole.union(split.where("range < last").select("row.*", last_epoch)).union(edge.select("row.*", last_epoch))


def word_count(text: Column) -> Column:
    """Number of words, the unit that budgets are counted in."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def source_domain(source: Column) -> Column:
    """Domain of a numbered source: the catalogue deals them to the web, books and forums in turn."""
    number = F.regexp_extract(source, "([0-9]+)$", 1).try_cast("bigint") % 3
    return F.when(number == 0, "web").when(number == 1, "books").when(number == 2, "forums").otherwise("other")


def mixed_documents(docs: DataFrame, budget_share: float = BUDGET_SHARE, epochs: int = EPOCHS) -> DataFrame:
    """The standard mixture of documents (doc_id, text, lang, source), with ``domain``, ``n_tokens`` and ``epoch``."""
    docs = docs.withColumns({"domain": source_domain(F.col("source")), "n_tokens": word_count(F.col("text"))})
    return mix(stored(docs, "counted-documents"), WEIGHTS, budget_share, epochs)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the standard mixture with the epoch each is taken in."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mixed_documents(docs).drop("text")
