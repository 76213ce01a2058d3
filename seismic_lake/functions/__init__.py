"""Column expressions: area rules, UTC time text, event dates and loose numbers.

Every function maps Columns to a Column built from Spark's own SQL functions, so
it stays inside whole-stage code generation and behaves the same with ANSI mode
on or off and in any session time zone.
"""

from seismic_lake.functions.area import (
    area_after_of,
    area_last_comma,
    area_last_comma_or_unknown,
    clean_area,
    strip_unicode,
)
from seismic_lake.functions.numbers import bad_number, loose_float, NUMBER_PATTERN
from seismic_lake.functions.time import epoch_ms_to_utc_text, event_date

__all__ = [
    "area_after_of",
    "area_last_comma",
    "area_last_comma_or_unknown",
    "clean_area",
    "strip_unicode",
    "bad_number",
    "loose_float",
    "NUMBER_PATTERN",
    "epoch_ms_to_utc_text",
    "event_date",
]
