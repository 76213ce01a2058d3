"""Rules that derive an area name from an event's ``place`` text.

Three rules exist and they disagree on purpose:

* :func:`area_after_of` is the rule the event table is reported by: the raw text
  between the first and second occurrence of the letters ``of``.
* :func:`area_last_comma` and :func:`area_last_comma_or_unknown` take the
  stripped text after the last comma.
* :func:`clean_area` drops only a leading ``<n> km <bearing> of`` prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string (the Unicode White_Space
# property: spaces, tabs, line breaks, no-break spaces and the like).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A leading distance-and-bearing prefix such as "12 km SSW of ", any case.
_DISTANCE_PREFIX = r"(?iU)^[0-9]+(?:\.[0-9]+)?\s*km\s+[nsew]{1,3}\s+of\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def area_after_of(place: Column | str = "place") -> Column:
    """Text between the first and second ``of`` in ``place``, untrimmed.

    The split is case-sensitive and also happens inside words ("Lofthaven",
    "off").  NULL when ``place`` is NULL or holds no ``of``.  ``get`` returns
    NULL for a missing element where ``getItem`` would fail under ANSI mode.
    """
    return F.get(F.split(_col(place), "of", -1), F.lit(1))


def _after_last_comma(place: Column) -> Column:
    return strip_unicode(F.substring_index(place, ",", -1))


def area_last_comma(place: Column | str = "place") -> Column:
    """Stripped text after the last comma, else ``place`` unchanged."""
    p = _col(place)
    return F.when(p.contains(","), _after_last_comma(p)).otherwise(p)


def area_last_comma_or_unknown(place: Column | str = "place") -> Column:
    """Stripped text after the last comma, else ``'Unknown'``; never NULL."""
    p = _col(place)
    return F.when(p.contains(","), _after_last_comma(p)).otherwise(F.lit("Unknown"))


def clean_area(place: Column | str = "place") -> Column:
    """``place`` stripped, without a leading distance-and-bearing prefix."""
    s = strip_unicode(_col(place))
    return strip_unicode(F.regexp_replace(s, _DISTANCE_PREFIX, ""))
