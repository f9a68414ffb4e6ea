"""Column expressions that split CSV text into records and cells.

A catalog export arrives as the whole text of one CSV file.  These
expressions tokenise it inside the JVM with Java regular expressions and
built-in array functions, so the parse never goes through Python.

Dialect: comma separator; a cell may be quoted with ``"``, in which case a
doubled ``""`` is one quote and the cell may hold commas and line breaks; a
quote further on in an unquoted cell (``32" TV``) is an ordinary character;
``\\n`` or ``\\r\\n`` ends a record; blank lines are not records.  All
quantifiers are possessive, so the matcher never backtracks and runs in
linear time on long cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted section at the start of a cell.  One that is never closed goes on to the end of
# the text.
QUOTED = r'"(?:[^"]++|"")*+"?+'

# One record: cells up to a line break outside a quoted section; not a blank line.
RECORD_PATTERN = rf'(?=[^\r\n])(?:{QUOTED})?+[^,\r\n]*+(?:,(?:{QUOTED})?+[^,\r\n]*+)*+'

# One cell, preceded by its separating comma (the record is given a leading
# comma, so every match consumes at least one character).
CELL_PATTERN = rf',((?:{QUOTED})?+[^,]*+)'

# The inside of a cell's quoted section, and what follows its closing quote.
SECTION_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?+(.*+)'


def strip_bom(text: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(text, "^\\x{FEFF}", "")


def csv_records(text: Column) -> Column:
    """Array of the non-blank records of a CSV text, in file order."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """The first non-blank record of a CSV text, without looking at the others."""
    found = F.regexp_extract(text, RECORD_PATTERN, 0)
    return F.when(found != "", found)


def csv_cells(record: Column) -> Column:
    """Array of the cell texts of one record, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, unquote)


def unquote(c: Column) -> Column:
    """Remove the surrounding quotes of a quoted cell and undouble inner quotes."""
    one, two = F.lit('"'), F.lit('""')
    inner = F.substr(c, F.lit(2), F.length(c) - 2)
    whole = c.endswith('"') & (F.length(c) >= 2) & ~F.contains(F.replace(inner, two, F.lit("")), one)
    # Text after the closing quote belongs to the cell as it is.
    parts = F.concat(
        F.replace(F.regexp_extract(c, SECTION_PATTERN, 1), two, one), F.regexp_extract(c, SECTION_PATTERN, 2)
    )
    return F.when(~c.startswith('"'), c).when(whole, F.replace(inner, two, one)).otherwise(parts)


def cell_at(cells: Column, position: int) -> Column:
    """The cell at a 0-based position, or null when the record is shorter."""
    return F.get(cells, F.lit(position))
