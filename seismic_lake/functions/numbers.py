"""Loosely typed numeric text to 32-bit floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional point, and an
# optional exponent.  "NaN", "Infinity", padded or empty text, or a line break at the end, do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else NULL."""
    d = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def loose_float(text: Column | str) -> Column:
    """Numeric text to double, then rounded to float; NULL for anything else."""
    return _finite(_col(text)).cast("float")


def bad_number(text: Column | str) -> Column:
    """True when the text is present but not a finite decimal number."""
    t = _col(text)
    return t.isNotNull() & _finite(t).isNull()
