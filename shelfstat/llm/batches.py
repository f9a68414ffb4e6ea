"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Rows handled at once, so that a task's memory follows a few texts and not a whole batch.
ROWS = 1000


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def by_size(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """The first column and the texts of the second one, in parts of about so many characters.

    A part ends with the text that fills it, so texts stay whole."""
    keys, texts, size = [], [], 0
    for batch in slices(batches):
        start, values = 0, batch.column(1).to_pylist()
        for end, value in enumerate(values, 1):
            size += len(value or "")
            if size >= chars:
                yield pa.concat_arrays([*keys, batch.column(0)[start:end]]), texts + values[start:end]
                keys, texts, size, start = [], [], 0, end
        keys.append(batch.column(0)[start:])
        texts += values[start:]
    if texts:
        yield pa.concat_arrays(keys), texts


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Neighbouring rows that agree in their first ``keys`` columns, as (values, parts).

    The parts of a run come one by one: a run may be larger than memory.  They must be
    consumed before the next run is asked for; what is left of them is skipped."""
    source = (b for b in batches if b.num_rows)
    waiting = next(source, None)

    def length(batch: pa.RecordBatch, values: tuple) -> int:
        """How many rows from the start have these values."""
        low, high = 0, batch.num_rows
        if row(batch, high - 1) == values:
            return high
        while high - low > 1:  # sorted input: the run is a prefix
            middle = (low + high) // 2
            low, high = (middle, high) if row(batch, middle) == values else (low, middle)
        return high

    def row(batch: pa.RecordBatch, i: int) -> tuple:
        return tuple(batch.column(k)[i].as_py() for k in range(keys))

    while waiting is not None:
        values = row(waiting, 0)

        def parts() -> Iterator[pa.RecordBatch]:
            nonlocal waiting
            while waiting is not None and row(waiting, 0) == values:
                n = length(waiting, values)
                part, rest = waiting.slice(0, n), waiting.slice(n)
                waiting = rest if rest.num_rows else next(source, None)
                yield part

        own = parts()
        yield values, own
        for _ in own:
            pass


def schema_of(df: DataFrame, *columns: str) -> str:
    """A schema text: names of ``df``'s columns keep their types, ``name type`` adds one."""
    types = dict(df.dtypes)
    return ", ".join(c if " " in c else f"`{c}` {types[c]}" for c in columns)
