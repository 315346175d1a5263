"""Credentials left in texts, found by pattern and by entropy.

Three kinds have a shape of their own: assignments to a secret-sounding name,
access key ids and long hexadecimal strings. Other credentials are found by how
random they look: a window slides over every long unbroken string, and its Shannon
entropy is kept up to date from the counts of its characters as one enters and one
leaves. What counts as random depends on the characters used; an allow-list takes
out harmless strings. All of it is plain column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_VALUE_CHARS = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Character classes, first match decides, with the entropy in bits that 95 % of the windows of random ones reach.
CLASSES = ((r"^[0-9]+$", 2.64), (r"^[0-9A-Fa-f]+$", 3.0), (r"^([a-z]+|[A-Z]+)$", 3.38), (r"^([a-z0-9]+|[A-Z0-9]+)$", 3.48),
           (r"^[A-Za-z_-]+$", 3.68), (r"", 3.78))
#: Strings that look random and are not secret: UUIDs, documentation samples, alphabets, rulers, and names or
#: paths made of words, which are told from random letters by their capitals and the length of their parts.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"(?i)example|sample|dummy|placeholder",
           r"(?i)abcdefgh|01234567|12345678", r"^[-_=+/]+$|[-_=+/]{4}",
           r"^[-_=+/]*(?:(?:[A-Z]{1,15}|[a-z]{0,15}(?:[A-Z][a-z]{2,15})*+)(?:[-_=+/]+|$))++$")


_RUN = 256
_SPANS = "array<struct<start:int,end:int,value:string>>"
_NO_SPANS = f"cast(array() as {_SPANS})"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed only once."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """``items`` in arrays of ``_RUN`` each. A fold copies what it carries at every step, so it should carry no more."""
    return _once(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.size(all_), F.lit(_RUN)), lambda at: F.slice(all_, at + 1, F.lit(_RUN))))


def _located(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches as an array of (start, end, value), in code points with the end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                       lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size")))
    sized = F.zip_with(sizes, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda s, v: F.struct(
        s["gap"].alias("gap"), s["size"].alias("size"), v.alias("value")))

    def add(state: Column, m: Column) -> Column:
        start = state["end"] + m["gap"]
        end = start + m["size"]
        span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def placed(runs: Column) -> Column:
        length = lambda run: F.aggregate(run, F.lit(0), lambda n, m: n + m["gap"] + m["size"])
        starts = F.aggregate(F.transform(runs, length), F.array(F.lit(0)), lambda ends, n: F.concat(
            ends, F.array(F.element_at(ends, -1) + n)))
        # There is one start more than runs: the end of the last.
        return F.flatten(F.zip_with(runs, starts, lambda run, start: F.coalesce(F.aggregate(
            run, F.struct(start.alias("end"), F.expr(_NO_SPANS).alias("spans")), add, lambda s: s["spans"]), F.expr(_NO_SPANS))))

    return _once(_runs(sized), placed)


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans``, which are in order, that overlap none of ``others``."""
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def free(run: Column) -> Column:
        reach = F.struct(F.get(run, F.lit(0))["start"].alias("start"), F.try_element_at(run, F.lit(-1))["end"].alias("end"))
        near = _once(reach, lambda r: F.filter(others, lambda o: overlap(o, r)))
        return _once(near, lambda n: F.filter(run, lambda c: ~F.exists(n, lambda o: overlap(o, c))))

    return F.flatten(F.transform(_runs(spans), free))


def _only_if(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.expr(_NO_SPANS))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits a character, of any ``window`` characters in a row of ``value``.

    The state of the fold holds the count of each distinct character in the window
    and the sum of n * log2(n) over them; a step changes the two counts that move.
    """
    chars = F.split(value, "")
    kinds = F.array_distinct(chars)
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    count = lambda counts, c: F.element_at(counts, F.array_position(kinds, c).cast("int"))

    def move(counts: Column, total: Column, c: Column, by: int) -> tuple[Column, Column]:
        n = count(counts, c)
        return (F.transform(counts, lambda n, k: n + F.when(F.get(kinds, k) == c, by).otherwise(0)),
                total - weight(n) + weight(n + by))

    def state(counts: Column, total: Column, best: Column) -> Column:
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

    def enter(s: Column, c: Column) -> Column:
        counts, total = move(s["counts"], s["total"], c, 1)
        return state(counts, total, s["best"])

    bits = lambda total: F.log2(F.lit(float(window))) - total / window

    def slide(s: Column, pair: Column) -> Column:
        counts, total = move(s["counts"], s["total"], pair["out"], -1)
        after = state(counts, total, s["best"])
        return F.transform(F.array(after), lambda a: _entered(a, pair["in"]))[0]

    def _entered(a: Column, c: Column) -> Column:
        counts, total = move(a["counts"], a["total"], c, 1)
        return state(counts, total, F.greatest(a["best"], bits(total)))

    start = state(F.transform(kinds, lambda _: F.lit(0)), F.lit(0.0), F.lit(0.0))
    filled = F.aggregate(F.slice(chars, 1, window), start, enter)
    filled = F.transform(F.array(filled), lambda s: state(s["counts"], s["total"], bits(s["total"])))[0]
    rest = F.slice(chars, F.lit(window + 1), F.greatest(F.size(chars) - window, F.lit(0)))
    pairs = F.zip_with(F.slice(chars, F.lit(1), F.size(rest)), rest,
                       lambda o, i: F.struct(o.alias("out"), i.alias("in")))
    return F.aggregate(pairs, filled, slide, lambda s: s["best"])


def _random_looking(value: Column) -> Column:
    limit = F.lit(None)
    for pattern, bits in reversed(CLASSES):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return ~allowed & (highest_entropy(value) >= limit)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, kind, end, value) in order of start and kind.

    ``kind`` numbers ``KINDS``. Matches of one kind never overlap; those of different
    kinds may, but a string is reported for its entropy only where no pattern matched.
    Null and empty texts have none. Other columns pass through.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(_located(body, ASSIGN, 2), lambda m: F.length(m["value"]) >= ASSIGN_VALUE_CHARS)
    docs = docs.withColumn("patterned", F.struct(
        _only_if(body.rlike(ASSIGN), assign).alias("assign"),
        _only_if(body.contains("AKIA"), _located(body, ACCESS)).alias("access"),
        _only_if(body.rlike(HEX), _located(body, HEX)).alias("hex"),
        _only_if(body.rlike(CANDIDATE), _located(body, CANDIDATE)).alias("candidates")))
    marked = lambda k: F.transform(F.col("patterned")[KINDS[k]], lambda m: F.struct(
        m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))
    docs = docs.withColumn("secrets", F.concat(*[marked(k) for k in range(3)]))
    free = _apart(F.col("patterned.candidates"), F.col("secrets"))
    random = F.transform(F.filter(free, lambda c: _random_looking(c["value"])), lambda c: F.struct(
        c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end"), c["value"].alias("value")))
    return docs.withColumn("secrets", F.array_sort(F.concat("secrets", random))).drop("patterned")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, all spans, and a digest of those found by pattern."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(3)),
                        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
