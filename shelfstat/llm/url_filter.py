"""Judging URLs by a list of rules, without a join.

A rule names a host, with all its subdomains, and the beginning of a path.  The rules are
held in a cascade of Bloom filters.  The first level encodes the listed keys.  The corpus's
complete key universe is then run against it, and the second level encodes the keys that it
wrongly accepted; the third the listed keys that the second accepts, and so on until no key
is mistaken.  For every key of the corpus the cascade's answer is then exact, in a few bits
for each rule, whatever the corpus's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.batches import schema_of, slices

DEFAULT_VERDICT = "allow"


@dataclass(frozen=True)
class Rule:
    """``host`` in lower case, ``path`` beginning and ending with a slash, and a verdict."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if not (self.host and self.path.startswith("/") and self.path.endswith("/")):
            raise ValueError(f"a rule needs a host and a path between slashes: {self}")

    @property
    def key(self) -> str:
        return self.host + self.path

    @property
    def shape(self) -> tuple[int, int]:
        """Labels of the host and slashes of the path."""
        return self.host.count(".") + 1, self.path.count("/")


class Bloom:
    """A Bloom filter over texts for a given share of false positives."""

    def __init__(self, keys: Iterable[str], share: float, level: int):
        keys = list(keys)
        self.level = level
        self.hashes = max(1, round(-math.log2(share)))
        self.bits = max(64, math.ceil(len(keys) * self.hashes / math.log(2)))
        self.words = np.zeros((self.bits + 7) // 8, np.uint8)
        for key in keys:
            for bit in self.places(key):
                self.words[bit >> 3] |= 1 << (bit & 7)

    def places(self, key: str) -> Iterator[int]:
        value = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"), self.level)
        low, high = value & (2**64 - 1), (value >> 64) | 1
        return ((low + i * high) % 2**64 % self.bits for i in range(self.hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.words[bit >> 3] >> (bit & 7) & 1 for bit in self.places(key))


class Cascade:
    """Exact membership in ``listed`` for a universe of keys.

    ``first`` encodes the listed keys; ``mistaken`` are all other keys of the universe that it
    accepts."""

    def __init__(self, first: Bloom, listed: set[str], mistaken: set[str]):
        self.levels = [first]
        encode, exclude = mistaken, listed
        while encode:
            level = Bloom(encode, 0.5, len(self.levels))
            self.levels.append(level)
            encode, exclude = {key for key in exclude if key in level}, encode

    def __contains__(self, key: str) -> bool:
        """The first level that rejects the key decides: an even one says it isn't listed."""
        for number, level in enumerate(self.levels):
            if key not in level:
                return number % 2 == 1
        return len(self.levels) % 2 == 1


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"), "#", 1))
    address = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(address, "/", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), F.substring(address, F.length(host) + 1, F.length(address))


def candidate_keys(host: str, path: str, shapes: list[tuple[int, int]]) -> Iterator[str]:
    """The keys of all rules that could fit, the longest first."""
    labels, steps = host.split("."), path.split("/")
    keys = {
        ".".join(labels[-n:]) + "/".join(steps[:slashes]) + "/"
        for n, slashes in shapes if n <= len(labels) and slashes < len(steps)
    }
    return iter(sorted(keys, key=lambda key: (-len(key), key)))


def judge(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the rules that fit, the longest decides.  Where none does, ``rule`` is null and the
    page is allowed, because its keys aren't listed.  A null or malformed URL has an empty
    host and path, which no rule fits.  Columns of ``pages`` with these names are replaced."""
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    listed = {rule.key for rule in rules}
    shapes = sorted({rule.shape for rule in rules})
    host, path = url_parts(url)
    parts = pages.select(*own, host.alias("host"), path.alias("path"))

    # About as many wrongly accepted keys as listed ones are expected, so the cascades' size
    # follows the rules and not the corpus.
    listed: dict[str, set[str]] = {}
    for rule in rules:
        listed.setdefault(rule.verdict, set()).add(rule.key)
    universe = len(shapes) * parts.select(F.approx_count_distinct(F.concat("host", "path"))).first()[0]
    first = {v: Bloom(keys, min(0.5, len(keys) / (universe + 1)), 0) for v, keys in listed.items()}

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen = {key for h, p in zip(*(c.to_pylist() for c in batch.columns), strict=True) for key in candidate_keys(h, p, shapes)}
            some = [key for key in seen if any(key in level for level in first.values())]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.string())], names=["key"])

    found = {row.key for row in parts.select("host", "path").mapInArrow(accepted, "key string").distinct().collect()}
    cascades = {v: Cascade(first[v], keys, {k for k in found - keys if k in first[v]}) for v, keys in listed.items()}
    names = [*own, "host", "path", "rule", "verdict"]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            decisions = []
            for h, p in zip(batch.column(len(own)).to_pylist(), batch.column(len(own) + 1).to_pylist(), strict=True):
                fitting = ((key, v) for key in candidate_keys(h, p, shapes) for v, cascade in cascades.items() if key in cascade)
                decisions.append(next(fitting, (None, DEFAULT_VERDICT)))
            columns = zip(*decisions, strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.string()) for c in columns)], names=names)

    return parts.mapInArrow(decide, schema_of(parts, *own, "host string", "path string", "rule string", "verdict string"))
