"""Toxicity, near copies and repeated lines on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfstat.llm import line_dedup, shingle_join, storage, toxicity
from shelfstat.llm.lexicon import TermFinder, allowed_edits


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_terms_are_found_within_their_edits():
    rng = random.Random(3)
    finder = TermFinder(["idiot", "scum", "worthless"])
    words = []
    for _ in range(5000):
        word = list(rng.choice(finder.terms))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", "i", "s", "x", "é"])
        words.append("".join(word) or "x")
    start, _, term, edits, _ = finder.find(" ".join(words))
    found = dict(zip(start.tolist(), zip(edits.tolist(), term.tolist(), strict=True), strict=True))
    at = 0
    for word in words:
        near = [(distance(word, t), i) for i, t in enumerate(finder.terms) if distance(word, t) <= allowed_edits(t)]
        assert found.get(at) == min(near, default=None), word
        at += len(word) + 1


def test_toxic_documents_score_high(spark):
    rng = random.Random(5)
    plain = [f"w{i}x" for i in range(300)]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=40)
        if i % 5 == 0:
            words[7] = words[20] = rng.choice(["moron", "idiot"])
        rows.append((i, " ".join(words), 0.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic").where("doc_id < 300")
    model = toxicity.train(docs, labels)
    # Made-up odd rows: nothing to read, a misspelled term, and a quoted one.
    odd = [(900, None, None), (901, "", None), (902, "you m0ron " * 3, None), (903, 'he said "moron" once', None)]
    result = {r.doc_id: r.score for r in toxicity.score(docs.union(spark.createDataFrame(odd, docs.schema)), model).collect()}
    assert all((result[i] >= toxicity.REJECT_SCORE) == (i % 5 == 0) for i in range(300, 400))
    assert result[900] == result[901] < toxicity.REJECT_SCORE < result[902]
    weight = toxicity.context_weight
    assert weight('he said "', '" once') < weight("that ", " again") < weight("you ", " there")
    empty = toxicity.train(docs, labels.where("false"))
    assert toxicity.score(docs.where("doc_id < 3"), empty).where("score < 0.3").count() == 3


def test_copies_of_a_toxic_text_leave_all_terms_in_the_lexicon(spark):
    rng = random.Random(11)
    plain = [f"{a}{b}{c}en" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    # Made-up abusive terms, each in a few texts, and one toxic text of 300 words that is repeated 50 times.
    terms = [f"{a}{b}{c}{d}wort" for a in "bdfgk" for b in "aeiou" for c in "lmn" for d in "aeo"] + ["zq", "wort" * 9]
    texts = [(" ".join([*rng.choices(plain, k=20), term, str(i)]), 1) for term in terms for i in range(3)]
    texts += [(" ".join([*rng.choices(plain, k=20), str(i)]), 0) for i in range(700)]
    texts += [(" ".join(f"{a}{b}{c}{d}heit" for a in "prstv" for b in "aeiou" for c in "lmn" for d in "aeio"), 1)] * 50
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[-1]], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert set(model.terms) == set(terms)


def test_terms_are_learnt_from_all_labelled_documents(spark):
    # Made-up abusive terms, each in 15 of 40,000 texts.
    docs = spark.range(40_000).selectExpr("id AS doc_id", "concat('text ', id, if(id < 300, concat(' wort', char(97 + id % 20)), ' all')) AS text")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id < 300) AS toxic"))
    assert model.terms == tuple(f"wort{c}" for c in "abcdefghijklmnopqrst")


@pytest.mark.parametrize("width, numerator", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, monkeypatch, width, numerator):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 16)  # groups span several blocks
    rng = random.Random(7)
    texts = [None, "", " \t", "one", "ONE", "a b", "É a b c"]
    for _ in range(12):
        base = [f"v{rng.randrange(5000)}" for _ in range(rng.choice([6, 12, 60, 400]))]
        for _ in range(rng.choice([1, 3, 60])):
            words = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40 * 2)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(5000)}"
            texts.append(" ".join(words))
    sets, group = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        group[i] = i
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= numerator * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shingle_join.linked_components(docs, width, shingle_join.Threshold(numerator, 100)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(rows) == len(texts)
    assert shingle_join.linked_components(docs.where("false")).count() == 0


def test_frequent_ngrams_are_counted_in_all_documents(spark):
    passage = "a passage that many of the texts hold"
    docs = spark.range(21_000).selectExpr(f"concat('own', id, ' word', id, ' here', id, if(id < 40, ' {passage}', '')) AS text")
    frequent = shingle_join.frequent_shingles(docs, 3)

    def found(text: str) -> list[bool]:
        return frequent[shingle_join.shingles(text, 3) & np.uint64(len(frequent) - 1)].tolist()

    assert len(found(passage)) == 6 and all(found(passage))
    assert not any(found("own1 word1 here1") + found("own30 word30 here30"))


def test_frequent_ngrams_exceed_the_average_of_all_counters(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "COUNTERS", 64)
    monkeypatch.setattr(shingle_join, "COUNTER_BLOCKS", 8)
    # One word for each counter of the first block, all in every text.
    words = {int(shingle_join.shingles(f"w{i}", 1)[0]) % 64: f"w{i}" for i in range(2000)}
    docs = spark.range(50).selectExpr(f"'{' '.join(words[i] for i in range(8))}' AS text")
    assert np.flatnonzero(shingle_join.frequent_shingles(docs, 1)).tolist() == list(range(8))


def test_sets_emit_no_more_keys_than_linked_ones_may_miss():
    rng = np.random.default_rng(3)
    none, threshold = np.zeros(shingle_join.COUNTERS, bool), shingle_join.Threshold(8, 10)
    for size in (400, 500, 3000):
        grams = np.sort(rng.integers(0, 1 << 64, size, np.uint64))
        keys = shingle_join.fragment_keys(grams, none, threshold)
        assert len(keys) <= sum(own + 1 for _, _, own in threshold.classes(size))
        for _ in range(20):  # as many differences as linked sets of this size may have
            other = np.sort(np.append(rng.permutation(grams)[size // 9 :], rng.integers(0, 1 << 64, size // 9, np.uint64)))
            assert np.isin(keys, shingle_join.fragment_keys(other, none, threshold)).any()


def test_marked_rows_hold_every_value_that_occurs(spark):
    rows = spark.range(5000).selectExpr("if(id = 7, null, id) AS id", "'x' AS word")
    among = spark.range(0, 5000, 100).selectExpr("if(id = 100, null, id) AS id")
    result = storage.marked(rows, "id", among, "likely").collect()
    likely = {r.id for r in result if r.likely}
    assert len(result) == 5000 and likely >= {r.id for r in among.collect()} and len(likely) < 60


def test_spread_lines_stay_only_where_they_occur_first(spark):
    spread, local = "This line is on all of the sites.", "This line is on a few sites only."
    # Half of the copies end in a carriage return.
    rows = [(i, f"own text {i}\n  {spread}{chr(13) if i % 2 else ''}\nok\n{local if i < 4 else ''}", f"s{i}", 1) for i in range(8)]
    rows += [(8, None, "s1", 1), (9, "", None, 1), (10, spread, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_removed int")
    result = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_spread_lines(docs, min_sites=5).collect()}
    assert result[0] == (rows[0][1], 0)
    assert all(result[i] == (f"own text {i}\nok\n{local if i < 4 else ''}", 1) for i in range(1, 8))
    assert (result[8], result[9], result[10]) == ((None, 0), ("", 0), ("", 1))
