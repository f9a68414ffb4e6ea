"""Scoring documents for toxicity.

Abusive terms are learnt from labelled documents and then found in every text, misspelled
ones included (see ``lexicon``).  Each hit is weighed by the words around it: a quoted or
reported term speaks less of abuse than one aimed at the reader.  The weights of a document
add up to a few features, and a logistic regression turns them into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.batches import schema_of, slices
from shelfstat.llm.lexicon import term_finder
from shelfstat.llm.storage import marked, written

# A term is in so many toxic documents at least, and in so large a share of all: else the rare
# words that only toxic documents hold by chance, and the list of terms, would grow with the table.
TERM_DOCUMENTS, TERM_SHARE = 3, 3e-4
# So large a share of the documents that hold a term is toxic.
TERM_PRECISION = 0.8
REJECT_SCORE = 0.3

# Texts scanned together, to bound a task's memory.
TEXTS_AT_ONCE = 250
CONTEXT_CHARS = 60
QUOTE_BEFORE = re.compile("[\"\u201c\u201e\u00ab\u2018][^\"\u201d\u201c\u00bb\u2019]*$")
QUOTE_AFTER = re.compile("^[^\"\u201c\u201e\u00ab\u2018]*[\"\u201d\u201c\u00bb\u2019]")
# Words that report speech or speak about a word.
REPORTING = re.compile(
    r"\b(said|says|wrote|called|calling|quoted?|word|term|insult|slur|sagte|nannte|wort|dijo|llam\u00f3|palabra|dit|appel\u00e9|mot)\b", re.I
)
# Words that address the reader.
ADDRESSING = re.compile(r"\b(you|your|you're|u|du|dein|ihr|tu|t\u00fa|eres|toi|vous)\b", re.I)
FEATURES = ["bias", "exact", "misspelled", "density"]


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]


def context_weight(before: str, after: str) -> float:
    """How much a term between these texts speaks of abuse: 1 without any sign."""
    weight = 1.0
    if QUOTE_BEFORE.search(before) and QUOTE_AFTER.search(after):
        weight *= 0.4
    if REPORTING.search(before) or REPORTING.search(after):
        weight *= 0.5
    if ADDRESSING.search(before) or ADDRESSING.search(after):
        weight *= 1.5
    return weight


def features(texts: list[str | None], terms: tuple[str, ...]) -> np.ndarray:
    """A row for each text; a null or empty one has only the bias."""
    out = np.zeros((len(texts), len(FEATURES)))
    out[:, 0] = 1
    if not terms:
        return out
    texts = [t or "" for t in texts]
    joined = "\n".join(texts)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, ends, _, edits, words = term_finder(terms).find(joined)
    n_words = np.diff(np.searchsorted(words, offsets))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    sums = np.zeros((len(texts), 2))
    for row, start, end, wrong in zip(rows.tolist(), starts.tolist(), ends.tolist(), edits.tolist(), strict=True):
        low, high = int(offsets[row]), int(offsets[row + 1]) - 1
        weight = context_weight(joined[max(low, start - CONTEXT_CHARS) : start], joined[end : min(high, end + CONTEXT_CHARS)])
        sums[row, int(wrong > 0)] += weight
    out[:, 1:3] = 1 - np.exp(-sums)
    out[:, 3] = np.minimum(1, 20 * sums.sum(axis=1) / np.maximum(1, n_words))
    return out


def learn_terms(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[str, ...]:
    """All words that tell toxic documents from others, in alphabetical order.

    Every row counts, so copies of a text should be one row."""
    least = max(TERM_DOCUMENTS, TERM_SHARE * labelled.count())
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    telling = (
        labelled.select(label, F.explode(words).alias("word")).where("word != ''")
        .groupBy("word").agg(F.count_if(F.col(label) == 1).alias("toxic"), F.count("*").alias("docs"))
        .where((F.col("toxic") >= least) & (F.col("toxic") >= TERM_PRECISION * F.col("docs")))
    )
    return tuple(sorted(r.word for r in telling.select("word").collect()))


def fit(rows: DataFrame, label: str, count: str, ridge: float = 1.0) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton's method; the bias isn't shrunk.

    ``rows`` has the features, and ``count`` tells how many documents a row stands for.  Each
    step adds up slope and curvature over all of them.  Without rows every score is low."""
    size = len(FEATURES)
    weights = np.zeros(size)
    shrink = np.full(size, ridge)
    shrink[0] = 1e-2
    for _ in range(50):
        power = reduce(add, (F.col(name) * weight for name, weight in zip(FEATURES, weights.tolist(), strict=True)))
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), power))))
        weighed = rows.select(*FEATURES, (F.col(count) * (F.col(label) - p)).alias("_miss"), (F.col(count) * p * (1 - p)).alias("_spread"))
        slopes = [F.sum(F.col("_miss") * F.col(a)) for a in FEATURES]
        bends = [F.sum(F.col("_spread") * F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES]
        sums = weighed.agg(*slopes, *bends).first()
        if sums[0] is None:
            return (-5.0, *[0.0] * (size - 1))
        slope = np.array(sums[:size]) - shrink * weights
        bend = np.array(sums[size:]).reshape(size, size) + np.diag(shrink)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from all documents with a label of 0 or 1.

    Copies count as one text, toxic if any of them is labelled so: else the ordinary words of
    a toxic text that is repeated often would pass for abusive terms.  Without labels every
    document gets the same low score."""
    texts = docs.select(key, F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    judged = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("_toxic"))
    chosen = texts.join(judged, key).groupBy("_hash").agg(F.min(key).alias(key), F.max("_toxic").alias("_toxic"))
    chosen = written(chosen, "labelled-keys")
    # Only labelled texts are worth a shuffle.
    found = marked(texts, key, chosen, "_likely").where("_likely").join(chosen, [key, "_hash"])
    labelled = written(found.dropDuplicates([key, "_hash"]).select("_text", "_toxic"), "labelled-texts")
    terms = learn_terms(labelled, "_text", "_toxic")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS_AT_ONCE):
            values = features(batch.column(0).to_pylist(), terms)
            columns = [pa.array(values[:, i]) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], names=[*FEATURES, "_toxic"])

    measured = labelled.mapInArrow(measure, schema_of(labelled, *(f"{name} double" for name in FEATURES), "_toxic"))
    # Most documents hold no term, so few rows differ.
    rows = written(measured.groupBy(*FEATURES, "_toxic").agg(F.count("*").alias("_count")), "toxicity-features")
    return ToxicityModel(terms, fit(rows, "_toxic", "_count"))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a toxicity score; null and empty texts score what no term at all does.
    A column of the score's name is replaced."""
    names = [c for c in docs.columns if c != score]
    weights = np.array(model.weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS_AT_ONCE):
            values = features(batch.column(names.index(text)).to_pylist(), model.terms)
            scores = 1 / (1 + np.exp(-values @ weights))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*names, score])

    return docs.select(*names).mapInArrow(rate, schema_of(docs, *names, f"{score} double"))
