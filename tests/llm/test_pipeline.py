"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_near_copies_with_missing_and_repeated_ids(spark):
    def text(name: str, last: str = "end") -> str:
        return " ".join([*(f"{name}{i}" for i in range(60)), last])

    kept = [
        (1, text("a")),
        (2, text("b")), (2, text("c")),  # one id, two documents
        (None, text("d")), (None, text("e")),
        (4, None), (5, ""), (6, ""),
        (7, text("f")),
    ]
    dropped = [
        (1, text("a")), (2, text("b")), (None, text("d")), (4, None),  # repeated rows
        (3, text("a", "other")), (None, text("b", "other")),
        (2, text("a", "third")),  # a copy, though other documents of its id are none
        (9, text("f")), (8, text("f", "other")),
    ]
    docs = spark.createDataFrame([*dropped, *kept], "doc_id long, text string")
    result = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert result.columns == docs.columns
    assert Counter(map(tuple, result.collect())) == Counter(kept)


def test_all_stages_in_turn(spark, scratch):
    """Toxic documents and copies go, a repeated line stays once, and the rest is packed."""
    rng = random.Random(4)
    plain = [f"{a}{b}{c}en" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    # Made-up documents: every fifth one is abusive; all hold a line that is on eight sites.
    line = "Subscribe to our letter for more of this."
    rows = [(i, " ".join([*rng.choices(plain, k=40), "you moron" if i % 5 == 0 else "you all"]) + f"\n{line}\r", f"s{i % 8}", 7) for i in range(200)]
    copy = (300, rows[1][1], "s1", 7)
    odd = [(301, None, "s1", None), (302, "", None, 0), (303, line, "s2", 1)]
    docs = spark.createDataFrame([*rows, copy, rows[2], *odd], "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.where("doc_id < 150").selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic").write.parquet(f"{scratch}/labels.parquet")

    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, scratch)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter([*(i for i in range(200) if i % 5), 2, 300, 301, 302, 303])
    lines = stages["line dedup"](spark, clean, scratch)
    assert lines.columns == docs.columns
    holding = {r.doc_id for r in lines.collect() if line in (r.text or "")}
    assert holding == {1} and lines.where("doc_id = 303").count() == 0 and lines.where("doc_id IN (301, 302)").count() == 2

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {*(i for i in range(200) if i % 5), 301, 302}
    assert len(packed) == len({(r.doc_id, r.piece) for r in packed})

    docs.where("false").write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{scratch}/labels.parquet").write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
