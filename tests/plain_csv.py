"""Plain-Python statement of the CSV export semantics, used to check the Spark scans."""

from __future__ import annotations

import csv
import io
import re
import struct

from shelfstat.schema import EXPORT_COLUMNS, MISSING_VALUE_TOKENS, PRODUCT_COLUMNS

DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def records(body: str) -> list[list[str]]:
    body = body[1:] if body.startswith("﻿") else body
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]


def typed(cells: list[str]) -> tuple:
    out = []
    for i, name in enumerate(PRODUCT_COLUMNS):
        c = cells[i] if i < len(cells) else None
        if name in ("product_id", "product_name", "category"):
            out.append(c if c else None)
        elif name == "rating_count":
            ok = c is not None and INTEGER.fullmatch(c) and -(2**31) <= int(c) < 2**31
            out.append(int(c) if ok else None)
        else:
            if c == "NaN":
                out.append("NaN")
            elif c is not None and DECIMAL.fullmatch(c):
                out.append(f32(float(c)))
            else:
                out.append(None)
    return tuple(out)


def by_name(header: list[str], cells: list[str]) -> tuple:
    names = [h.strip().lower() for h in header]
    out = []
    for n in EXPORT_COLUMNS:
        v = cells[names.index(n)] if n in names and names.index(n) < len(cells) else None
        out.append(None if v is None or v in MISSING_VALUE_TOKENS else v)
    return tuple(out)
