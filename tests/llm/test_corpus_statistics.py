"""Operators that compare documents with collections, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from subtrack.llm import language_model, source_divergence, target_sampling
from subtrack.llm.common import byte_classes, words_in_blocks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_blocks_never_cut_a_word():
    text = b"ab \t Cde.f " * 7 + b"X" * 40 + b"\n" + "é".encode() * 3000
    classes = byte_classes([*b"abcdefXC", *range(128, 256)])
    for size in [*range(1, 50), 5000]:
        assert sum(words_in_blocks(text, None, size), []) == text.split()
        assert sum(words_in_blocks(text, classes, size), []) == re.findall(rb"[a-z\x80-\xff]+", text.lower())


@pytest.mark.parametrize("run_words", [1, 3])
def test_bucket_counts_and_sliced_sums(run_words, monkeypatch):
    rng = random.Random(run_words)
    text = " ".join(rng.choices(["a", "Bc", "é1", "x-y", "Q"], k=3000))
    words = WORD.findall(_ascii_lower(text))
    runs = [" ".join(words[k:k + n]) for n in range(1, run_words + 1) for k in range(len(words) - n + 1)]
    want = Counter(zlib.crc32(run.encode()) % 10000 for run in runs)
    monkeypatch.setattr(target_sampling, "words_in_blocks", lambda t, c: words_in_blocks(t, c, 100))
    n_words, counts = target_sampling.bucket_counts(text.encode(), run_words)
    assert n_words == len(words) and {k: n for k, n in enumerate(counts) if n} == want
    gains = np.array([rng.randint(-9000, 9000) for _ in counts])
    assert target_sampling.sliced_sum(counts, target_sampling.gain_planes(gains)) == int((counts * gains).sum())


def test_documents_like_a_target(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["Red", "blue", "grün", "one1", "two."], k=rng.randint(15, 40))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(200, None), (201, ""), (202, "red " * 300_000), (5, texts[5]), (None, texts[6])]
    target = ["red red one1 BLUE", None, "red"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, rank string")
    found = target_sampling.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()

    buckets = [Counter(zlib.crc32(w.encode()) % 10000 for w in WORD.findall(_ascii_lower(t))) for _, t in rows]
    s, t = sum(buckets, Counter()), Counter(zlib.crc32(w.encode()) % 10000 for x in target for w in WORD.findall(_ascii_lower(x)))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    want = []
    for (key, _), held in zip(rows, buckets):
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(n * gain[b] for b, n in held.items())
        want.append([key, held.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for k, row in enumerate(able[:len(able) * 30 // 100]):
        row[4] = k + 1
    assert sorted(map(str, map(tuple, found))) == sorted(str(tuple(r)) for r in want)
    assert target_sampling.draw_like(docs.limit(0), docs).count() == 0


def _plain_divergence(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms, lang, source = TERM.findall(_ascii_lower(text)), lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= least)
        whole = Counter({t: sum(counts[lang, s][t] for s in sources) for t in kept})

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10 ** 9 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        share = {s: shares(counts[lang, s]) for s in sources}
        all_ = shares(whole)
        for s in sources:
            pairs = [(-sum(apart(share[s][t], share[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            terms = [(-apart(share[s][t], all_[t]), t.encode(), t) for t in kept
                     if counts[lang, s][t] and share[s][t] > all_[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -v, k + 1) for k, (v, _, item) in enumerate(items)}
    return found


def test_source_divergence(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta", "ñu", "zeta", "ｚ", "𐐀x", "q", *("w" + chr(97 + k) for k in range(26))]
    rows = [(" ".join(rng.choices(words, rng.choices([1, 3, 9], k=len(words)), k=rng.randint(0, 12))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None])) for _ in range(300)]
    rows += [(None, "en", "empty"), ("rare words only", "fr", "a"), ("", "fr", "b"), ("beta " * 300_000, "en", "a"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, n string")
    for least, top in ((10, 10), (4, 3)):
        found = source_divergence.source_divergence(docs, least_documents=least, top=top)
        assert {tuple(r) for r in found.collect()} == _plain_divergence(rows, least, top)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def _sequences(rng, n):
    """Made-up texts in which the next word mostly depends on the last one."""
    words = [f"w{k}" for k in range(1500)]
    texts = []
    for _ in range(n):
        text = [rng.choice(words)]
        for _ in range(rng.randint(0, 60)):
            text.append(words[int(text[-1][1:]) * 7 % 1500] if rng.random() < 0.8 else rng.choice(words))
        texts.append(" ".join(text))
    return texts


def test_scores_of_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 1200)
    rng = random.Random(4)
    texts = [*_sequences(rng, 700), None, "", "W1\x0bw2\u00a0w3 new", "long" * 30 + " x", "a b " * 200_000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "w1 w2")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    found = language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()

    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text)), None]
    counts = Counter(t for k, text in rows if k is not None and k % 5 for t in tokens(text))
    size = counts.total() + len(counts) + 1
    want = [(k, len(t := tokens(text)), sum(counts[w] > 0 for w in t), counts.total(),
             sum(math.log10((counts[w] + 1) / size) for w in t)) for k, text in rows]
    order = lambda r: (r[0] is None, r[0], r[1])
    for row, plain in zip(sorted(map(tuple, found), key=order), sorted(want, key=order), strict=True):
        assert row[:4] == plain[:4] and row[4] == pytest.approx(plain[4])
        assert row[5] < 0
    nothing = language_model.score_texts(docs.limit(1), F.lit(False)).first()
    assert nothing.train_tokens == nothing.base_score == nothing.n_known == 0 and nothing.score <= 0
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_changes_of_a_weight_are_summed():
    rng = np.random.default_rng(8)
    values = rng.random((50, 4), np.float32)
    for times in ([1, 1, 1], [3, 1, 2, 1, 40], [5], []):
        times = np.array(times, np.int64)
        order, starts = rng.integers(0, 50, times.sum()), np.cumsum(times) - times
        found = language_model._summed(values, order, starts, times)
        want = [values[order[a:a + n]].sum(axis=0) for a, n in zip(starts, times)]
        assert found.shape == (len(times), 4) and found == pytest.approx(np.array(want).reshape(-1, 4), rel=1e-5)


def test_model_learns_sequences_and_its_chances_add_up(spark):
    texts = _sequences(random.Random(6), 4000)
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    counts = language_model.word_counts(docs.where("key >= 400"))
    model = language_model.train(docs.where("key >= 400"), counts)
    n, known, score, others = model.score([t.encode() for t in texts[:400]])
    base = known.sum() - n.sum() * math.log10(model.tokens + model.kinds + 1)
    assert not any(others) and score.sum() > base + 0.3 * n.sum()
    ids = np.arange(len(model.words) + 1)
    chance = np.where((ids == 0) | (ids > language_model.PREDICTED), np.append(0, model.counts)[ids] + 1, model.tail_size) / model.tail_size
    for at, rows, bias, outcome in model.steps(np.full((2, len(ids)), 5), ids):
        chance[at] *= model.chances(rows, bias)[np.arange(len(outcome)), outcome]
    assert chance.sum() == pytest.approx(1, abs=1e-4)
