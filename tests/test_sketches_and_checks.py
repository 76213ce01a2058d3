"""Sketch queries within their stated bounds, the schema check, and scan plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seismic_lake.operators.audit import SchemaMismatch, check_schema
from seismic_lake.plans import analytics, gold
from tests.compare import duck
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]
BASE = gold.EVENTS_WITH_AREA_SQL


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_events_by_day(spark, folder):
    root = data_dir(folder)
    exact = dict(((r[0], (r[1], r[2])) for r in duck(root).execute(
        f"SELECT d, count(DISTINCT net || chr(0) || code), count(*) FROM ({BASE}) "
        "WHERE net IS NOT NULL AND code IS NOT NULL GROUP BY d").fetchall()))
    got = analytics.approx_distinct_events_by_day(spark, root).collect()
    assert {r.event_date for r in got} == set(exact)
    for r in got:
        n, rows = exact[r.event_date]
        assert r.rows == rows and abs(r.approx_events - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_areas_by_network(spark, folder):
    root = data_dir(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck(root).execute(
        f"SELECT net, count(DISTINCT area), count(*) FROM ({BASE}) WHERE net IS NOT NULL GROUP BY net").fetchall()}
    got = analytics.approx_distinct_areas_by_network(spark, root).collect()
    assert {r.net for r in got} == set(exact)
    for r in got:
        n, rows = exact[r.net]
        assert r.rows == rows and abs(r.approx_areas - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_magnitude_quantiles(spark, folder):
    root = data_dir(folder)
    values = {}
    for area, mag in duck(root).execute(f"SELECT area, mag::DOUBLE FROM ({BASE}) WHERE mag IS NOT NULL").fetchall():
        values.setdefault(area, []).append(mag)
    got = analytics.approx_magnitude_quantiles(spark, root).collect()
    assert {r.area for r in got} == set(values)
    for r in got:
        xs = values[r.area]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = sum(x <= v for x in xs)
            below = sum(x < v for x in xs)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, (r.area, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_areas_bounds(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    total = con.execute("SELECT count(*) FROM quake_events").fetchall()[0][0]
    exact = dict(con.execute(f"SELECT area, count(*) FROM ({BASE}) GROUP BY area").fetchall())
    got = {r.area: r.est_events for r in analytics.approx_top_areas(spark, root).collect()}
    for area, c in exact.items():
        if c >= 0.012 * total:
            assert area in got
        if c < 0.008 * total:
            assert area not in got
    for area, est in got.items():
        assert abs(est - exact[area]) <= 0.001 * total


def test_schema_check_passes_and_fails(spark):
    root = data_dir("sf0.01")
    report = analytics.schema_conformance_check(spark, root).collect()
    assert len(report) == 28 and all(r.ok for r in report)
    events = gold.events(spark, root)
    with pytest.raises(SchemaMismatch, match="mag"):
        check_schema(spark, events.withColumn("mag", F.col("mag").cast("double")))
    with pytest.raises(SchemaMismatch, match="insert_dt"):
        check_schema(spark, events.drop("insert_dt"))
    with pytest.raises(SchemaMismatch, match="extra"):
        check_schema(spark, events.withColumn("area", F.lit("x")))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    root = data_dir("sf0.01")
    quakes = _plan(gold.count_by_area(spark, root))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,earthquake)]" in quakes
    assert "ReadSchema: struct<place:string,type:string>" in quakes
    strong = _plan(gold.events_above_magnitude(spark, root))
    assert "GreaterThan(mag,5.0)" in strong and "ReadSchema: struct<place:string,mag:float>" in strong
    week = _plan(gold.strongest_area_last_week(spark, root))
    assert "GreaterThanOrEqual(time,2026-03-24)" in week and "LessThan(time,2026-04-01)" in week
    assert "TakeOrderedAndProject" in week
