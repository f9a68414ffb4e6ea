"""Product rows to JSON messages and back.

A message value is the UTF-8 text of one JSON object holding the product
fields plus ``timestamp``, the send time as UTC text with six fractional
digits and no offset.  Encoding writes missing values and NaN as ``null`` and
non-ASCII text as raw UTF-8.  Decoding is lenient the way the feed needs:
keys match case-insensitively, numbers may come as text, bare ``NaN`` is
accepted, and a body that is not a JSON object is kept aside in
``_corrupt_record`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.numbers import float_value, nan_to_null, whole_int_value
from shelfstat.schema import FLOAT_COLUMNS, INT_COLUMNS, PRODUCT_COLUMNS, STRING_COLUMNS

# Send-time text format: ISO-8601 with microseconds and no zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Send times as messages bring them: date and time parted by T or a space.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?\z"

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def utc_now() -> Column:
    """The current time as a UTC timestamp without zone (one value per query or micro-batch)."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def send_time(at: str | None = None) -> Column:
    """Send-time text: ``at`` (UTC wall-clock text such as ``2026-07-01 00:00:00``)
    when given, else the current UTC time."""
    ts = F.lit(at).cast("timestamp_ntz") if at is not None else utc_now()
    return F.date_format(ts, TIMESTAMP_FORMAT)


def product_record(df: DataFrame, at: str | None = None) -> Column:
    """Struct of the eight product fields (NaN as null) plus ``timestamp``."""
    fields = [F.col(c) for c in STRING_COLUMNS]
    fields += [nan_to_null(F.col(c)).alias(c) for c in FLOAT_COLUMNS]
    fields += [F.col(c) for c in INT_COLUMNS]
    return F.struct(*fields, send_time(at).alias("timestamp"))


def encode_products(df: DataFrame, at: str | None = None) -> DataFrame:
    """One message per product row: ``value`` is the record as UTF-8 JSON bytes.

    A shuffle-free projection that stays in generated code."""
    json_text = F.to_json(product_record(df, at), JSON_WRITE_OPTIONS)
    return df.select(json_text.cast("binary").alias("value"))


def message_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


JSON_READ_OPTIONS = {"allowSingleQuotes": "false"}


def _parse(text: Column) -> Column:
    """The text read as JSON (bare NaN is allowed): an array of its object as a string map
    and of a last one that marks the end."""
    # The parser ignores what follows a complete value.  With the text as the first item of an
    # array, the mark is the second one only if the text is a single value.
    items = F.concat(F.lit("["), _trimmed(text), F.lit(',{"whole_body":true}]'))
    return F.from_json(items, "array<map<string,string>>", JSON_READ_OPTIONS)


def _object(text: Column, parsed: Column) -> Column:
    """The entries of a text that is exactly one JSON object; null for any other."""
    t = _trimmed(text)
    whole = (F.size(parsed) == 2) & (F.try_element_at(F.get(parsed, 1), F.lit("whole_body")) == "true")
    return F.when(t.startswith("{") & t.endswith("}") & whole, F.get(parsed, 0))


def _field(obj: Column, name: str) -> Column:
    """Raw text of the entry keyed ``name``, else of the first entry whose key
    equals ``name`` ignoring case.

    The exact-key lookup is a plain map access; the case-insensitive scan of
    the entries only runs for the messages that spell the key differently."""
    hit = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(name))
    return F.coalesce(F.try_element_at(obj, F.lit(name)), F.get(hit, 0)["value"])


def _iso_time(text: Column) -> Column:
    """Timestamp from ISO text with a date and a time of day, without an offset."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz"))


def _missing(raw: Column) -> Column:
    # Bare NaN is re-quoted by the JSON reader, the string "NaN" is not.
    return raw.isNull() | raw.isin("NaN", '"NaN"')


def decode_messages(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed product rows from message bodies.

    Output: the ``keep`` columns, the eight product fields, ``timestamp``
    (TIMESTAMP_NTZ) and ``_corrupt_record`` (the text of a body that is not a
    JSON object, else null).  A field is null when its key is absent, its value
    is null or NaN, or the value does not convert.
    """
    keep = keep or []
    texts = df.select(*keep, message_text(F.col(value_col)).alias("_text"))
    # Filters on decoded fields would be pushed below a plain projection, each with its own
    # copy of the parse.  They stay above a generator, so every message is parsed once.
    read = texts.select(*keep, F.inline(F.array(F.struct(F.col("_text"), _parse(F.col("_text")).alias("_parsed")))))
    parsed = read.select(*keep, "_text", _object(F.col("_text"), F.col("_parsed")).alias("_obj"))
    names = PRODUCT_COLUMNS + ["timestamp"]
    raw = parsed.select(
        *keep, "_text", "_obj", *[_field(F.col("_obj"), c).alias(f"_raw_{c}") for c in names]
    )

    def clean(c: str) -> Column:
        r = F.col(f"_raw_{c}")
        return F.when(~_missing(r), r)

    out = [F.col(k) for k in keep]
    out += [clean(c).alias(c) for c in STRING_COLUMNS]
    out += [float_value(clean(c)).alias(c) for c in FLOAT_COLUMNS]
    out += [whole_int_value(clean(c)).alias(c) for c in INT_COLUMNS]
    out.append(_iso_time(clean("timestamp")).alias("timestamp"))
    out.append(F.when(F.col("_obj").isNull(), F.col("_text")).alias("_corrupt_record"))
    return raw.select(*out)
