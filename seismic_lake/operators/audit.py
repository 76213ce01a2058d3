"""Table checks: NULL counts per column and conformance to the table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismic_lake.functions import area_after_of
from seismic_lake.schemas import PROPERTY_COLUMNS, TABLE_SCHEMA, simple_type_name


class SchemaMismatch(ValueError):
    """The event table's columns differ from the event-table schema."""


def null_audit(events: DataFrame) -> DataFrame:
    """NULL count per checked column, with the table's row count; one pass.

    Checked: the 26 scalar event columns, the three geometry fields (a NULL
    struct counts as NULL in each), ``insert_dt`` and the derived ``area``.
    """
    checks = [(c, F.col(c)) for c in PROPERTY_COLUMNS]
    checks += [(f"geometry.{f}", F.col("geometry")[f]) for f in ("longitude", "latitude", "depth")]
    checks += [("insert_dt", F.col("insert_dt")), ("area", area_after_of("place"))]
    aggs = [F.count_if(expr.isNull()).alias(f"c{i}") for i, (_, expr) in enumerate(checks)]
    one = events.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    pairs = F.array(*[
        F.struct(F.lit(name).alias("column"), F.col(f"c{i}").alias("null_count"))
        for i, (name, _) in enumerate(checks)
    ])
    return one.select(F.inline(pairs), "total_rows")


def schema_report(spark: SparkSession, actual: T.StructType,
                  expected: T.StructType = TABLE_SCHEMA) -> DataFrame:
    """One row per expected column: position, names and types, and whether both match."""
    rows = []
    for i, field in enumerate(expected.fields):
        got = actual.fields[i] if i < len(actual.fields) else None
        exp_t = simple_type_name(field.dataType)
        act_t = simple_type_name(got.dataType) if got is not None else None
        ok = got is not None and got.name == field.name and act_t == exp_t
        rows.append((i + 1, field.name, exp_t, act_t, ok))
    schema = "position int, column string, expected_type string, actual_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def check_schema(spark: SparkSession, events: DataFrame,
                 expected: T.StructType = TABLE_SCHEMA) -> DataFrame:
    """The schema report of ``events``; raises :class:`SchemaMismatch` on any difference."""
    actual = events.schema
    report = schema_report(spark, actual, expected)
    extra = len(actual.fields) > len(expected.fields)
    bad = [r for r in report.collect() if not r.ok]
    if bad or extra:
        lines = [f"{r.position} {r.column}: expected {r.expected_type}, got {r.actual_type}" for r in bad]
        if extra:
            lines.append("extra columns: " + ", ".join(f.name for f in actual.fields[len(expected.fields):]))
        raise SchemaMismatch("; ".join(lines))
    return report
