"""Strict text-to-number conversions shared by the CSV and message readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Currency signs, thousands separators,
# percent signs and surrounding spaces do not match, nor does a final line break.
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# A plain integer: optional sign and digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def plain_float(text: Column) -> Column:
    """FLOAT from a plain decimal number or the exact text ``NaN``; null otherwise."""
    ok = text.rlike(PLAIN_DECIMAL) | (text == F.lit("NaN"))
    return F.when(ok, text.try_cast("float"))


def plain_int(text: Column) -> Column:
    """INT from a plain integer within 32 bits; null otherwise."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))


def nonempty(text: Column) -> Column:
    """The text itself, or null for the empty string."""
    return F.when(text != F.lit(""), text)


def float_value(text: Column) -> Column:
    """FLOAT from a plain decimal number; any other text gives null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("float"))


def whole_int_value(text: Column) -> Column:
    """INT from numeric text without a fractional part (``17421.0`` gives 17421);
    null when the value has a fraction, is out of the 32-bit range or is not a number."""
    d = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(d == F.floor(d), d.try_cast("int"))


def formatted_number(text: Column) -> Column:
    """The text of a number without its dress: spaces, ``₹``, commas and one final ``%``."""
    return F.regexp_replace(F.translate(text, " ₹,", ""), r"%\z", "")


def nan_to_null(c: Column) -> Column:
    """Replace NaN by null in a floating-point column."""
    return F.when(~F.isnan(c), c)
