"""Plain-Python statement of the message decoding rules, used to check the Spark decoder."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

from shelfstat.schema import PRODUCT_COLUMNS
from tests.plain_csv import f32

FIELDS = PRODUCT_COLUMNS + ["timestamp"]
TS = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?")


def _missing(v) -> bool:
    return v is None or v == "NaN" or (isinstance(v, float) and math.isnan(v))


def _as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def _float(v):
    try:
        x = float(v) if not isinstance(v, str) else float(v.strip())
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else f32(x)


def _int(v):
    try:
        d = Decimal(_as_text(v).strip())
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite() or d != d.to_integral_value() or not (-(2**31) <= d < 2**31):
        return None
    return int(d)


def _ts(v):
    m = TS.fullmatch(v) if isinstance(v, str) else None
    if not m:
        return None
    frac = (m.group(3) or "").ljust(6, "0")
    return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}.{frac}")


class _Pairs(list):
    """The key-value pairs of a JSON object, in text order."""


def decode(value: bytes) -> tuple:
    """(eight fields, timestamp, corrupt text) for one message body.

    A null body (a tombstone) has no text: every field and the corrupt text are null."""
    if value is None:
        return (None,) * (len(FIELDS) + 1)
    text = bytes(value).decode("utf-8", "replace")
    try:
        pairs = json.loads(text, object_pairs_hook=_Pairs)
    except ValueError:
        pairs = None
    if not isinstance(pairs, _Pairs):
        return (None,) * len(FIELDS) + (text,)
    raw = {}
    for k, v in pairs:
        raw.setdefault(k.lower(), v)
    out = []
    for f in FIELDS:
        v = raw.get(f)
        if _missing(v):
            out.append(None)
        elif f in ("product_id", "product_name", "category"):
            out.append(_as_text(v))
        elif f == "rating_count":
            out.append(_int(v))
        elif f == "timestamp":
            out.append(_ts(v))
        else:
            out.append(_float(v))
    return tuple(out) + (None,)
