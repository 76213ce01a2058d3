"""Tables stored as one file or as a folder give streams the same rows; edge cases of loose numbers."""

from __future__ import annotations

import pytest

from seismic_lake.functions.numbers import loose_float
from seismic_lake.operators.features import n_features


def test_a_line_break_is_no_part_of_a_number(spark):
    texts = spark.createDataFrame([("1.5",), ("1.5\n",), ("\n1.5",)], "t string")
    assert [r[0] for r in texts.select(loose_float("t")).collect()] == [1.5, None, None]


def test_missing_features_count_as_none_in_either_mode(spark):
    docs = spark.sql("SELECT named_struct('features', CAST(NULL AS ARRAY<STRING>)) AS doc")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert docs.select(n_features("doc")).first()[0] == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
