"""All stages of the corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from subtrack.llm import decontamination


def test_stages_keep_columns_and_remove_what_they_find(spark, tmp_path):
    rng = random.Random(9)
    words = {lang: [f"{start}{''.join(rng.choices(letters, k=4))}" for _ in range(300)]
             for lang, start, letters in (("en", "th", "aeiounrst"), ("de", "sch", "eirnüöbgk"))}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    passage = text("en", 20)
    rows = [(k, text(lang, 60), lang, f"src{k % 4}") for k, lang in enumerate(["en", "de"] * 60)]
    rows += [(200, rows[0][1], "en", "src1"), (201, f"{text('en', 500)} {passage}. {text('en', 5)}", "en", "src1"),
             (202, f"{passage} {text('en', 9)}", "en", "src2"), (203, None, None, None), (204, "12 !?", "en", "src2"),
             (205, text("de", 60), None, None), rows[1]]
    names = ["now", "found", "epoch", "domain", "row_number", "prediction", "row", "document", "key"]
    docs = spark.createDataFrame([(*r, *[f"{r[0]} {n}" for n in names]) for r in rows],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, gone = {r[0] for r in rows}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", *names]
        found = docs.collect()
        assert all(r[n] == f"{r.doc_id} {n}" for r in found for n in names)
        gone[name] = kept - {r.doc_id for r in found}
        kept -= gone[name]
        assert len(found) == len(kept) + (name == "language")  # the repeated row goes with the near duplicates
        texts = {r.doc_id: r for r in found}
    assert gone["language"] == {203, 204} and gone["near_duplicates"] == {200} and gone["decontamination"] == {202}
    assert 0 < len(gone["mixing"]) < 60 and all(r.lang in ("en", "de") for r in found)
    table = decontamination.WindowTable([(1, passage)], 13)
    assert not any(table.scan(r.text.encode())[1] for r in found)
    last = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in last.collect()} == kept
