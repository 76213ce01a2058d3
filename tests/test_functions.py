"""Column rules on small made-up rows, in several session zones and ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest

from seismic_lake import functions as C
from seismic_lake.operators import reports as R

# Made-up places covering each rule's cases:
# place, after "of", last comma, last comma or Unknown, without distance prefix.
PLACES = [
    ("3 km N of Alpha, XX", " Alpha, XX", "XX", "XX", "Alpha, XX"),
    ("Beta Ridge", None, "Beta Ridge", "Unknown", "Beta Ridge"),
    ("Epsilon, QQ", None, "QQ", "QQ", "Epsilon, QQ"),
    ("Gulf of Gamma", " Gamma", "Gulf of Gamma", "Unknown", "Gulf of Gamma"),
    ("9 km E of Gulf of Gamma, YY", " Gulf ", "YY", "YY", "Gulf of Gamma, YY"),
    ("off the coast of Delta", "f the coast ", "off the coast of Delta", "Unknown", "off the coast of Delta"),
    ("5 km S of Sofala, ZZ", " S", "ZZ", "ZZ", "Sofala, ZZ"),
    ("Zeta,", None, "", "", "Zeta,"),
    ("", None, "", "Unknown", ""),
    (None, None, None, "Unknown", None),
    ("4km ne of VELL, BRASK", " VELL, BRASK", "BRASK", "BRASK", "VELL, BRASK"),
    ("12.5 km SSW of Vell,\tBrask", " Vell,\tBrask", "Brask", "Brask", "Vell,\tBrask"),
    ("7 km W of Orrin, Ibrosa ", " Orrin, Ibrosa ", "Ibrosa", "Ibrosa", "Orrin, Ibrosa"),
    ("  2 km N of Lofthaven  ", " L", "  2 km N of Lofthaven  ", "Unknown", "Lofthaven"),
    ("10 km W OF Mott", None, "10 km W OF Mott", "Unknown", "Mott"),
    ("10 km OF Mott", None, "10 km OF Mott", "Unknown", "10 km OF Mott"),
    ("of", "", "of", "Unknown", "of"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_area_rules(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(p[0],) for p in PLACES], "place string")
        got = df.select(
            "place", C.area_after_of("place"), C.area_last_comma("place"),
            C.area_last_comma_or_unknown("place"), C.clean_area("place")).collect()
        assert [tuple(r) for r in got] == PLACES
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


TIMES = [
    (0, "1970-01-01 00:00:00"),
    (-1, "1969-12-31 23:59:59"),
    (1700000000999, "2023-11-14 22:13:20"),
    (1710037800000, "2024-03-10 02:30:00"),
    (1731662617720, "2024-11-15 09:23:37"),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata", "Pacific/Chatham"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_utc_text_in_any_zone(spark, zone, ansi):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "ms bigint")
        got = df.select(C.epoch_ms_to_utc_text("ms").alias("t")).select(
            "t", C.event_date("t").alias("d")).collect()
        assert [r.t for r in got] == [w for _, w in TIMES]
        assert [r.d for r in got] == [dt.date.fromisoformat(w[:10]) if w else None for _, w in TIMES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
        spark.conf.unset("spark.sql.ansi.enabled")


def test_event_date_of_junk_is_null(spark):
    df = spark.createDataFrame([("abc",), ("",), ("2026-13-01 00:00:00",), (None,)], "time string")
    assert [r.d for r in df.select(C.event_date("time").alias("d")).collect()] == [None] * 4


NUMBERS = [
    ("1.78", 1.78, False), ("109", 109.0, False), ("-0.5", -0.5, False), ("5.0000001", 5.0, False),
    ("2.5e1", 25.0, False), (".5", 0.5, False), ("abc", None, True), ("", None, True), ("NaN", None, True),
    ('"NaN"', None, True), ("Infinity", None, True), ("1e999", None, True), (" 2.5", None, True),
    ("1.5d", None, True), ("0x10", None, True), (None, None, False),
]


def test_loose_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    got = df.select(C.loose_float("t").alias("f"), C.bad_number("t").alias("bad")).collect()
    for (text, value, bad), r in zip(NUMBERS, got):
        assert r.bad == bad, text
        if value is None:
            assert r.f is None, text
        else:
            assert r.f == pytest.approx(value, rel=1e-6), text


def _events(spark, rows):
    """A small made-up event table with the columns the reports read."""
    return spark.createDataFrame(rows, "place string, mag float, time string, type string")


def test_threshold_is_strict_on_floats(spark):
    ev = _events(spark, [("a of B", m, "2026-01-01 00:00:00", "earthquake") for m in (5.0, 5.0000001, 5.01, None)])
    assert [r.mag for r in R.events_above_magnitude(ev).collect()] == [pytest.approx(5.01, rel=1e-6)]


def test_week_includes_eight_days(spark):
    rows = [(f"x of D{d}", 1.0, (dt.date(2026, 3, 31) + dt.timedelta(days=d)).isoformat() + " 12:00:00", "earthquake")
            for d in (-8, -7, 0, 1)]
    got = {r.place for r in R.trailing_window(_events(spark, rows), "2026-03-31").collect()}
    assert got == {"x of D-7", "x of D0"}


def test_top_one_ties(spark):
    same_mag = _events(spark, [("q of Zed", 4.0, "2026-03-30 00:00:00", "earthquake"),
                               ("q of Abe", 4.0, "2026-03-30 01:00:00", "earthquake"),
                               ("no area", 4.0, "2026-03-30 02:00:00", "earthquake"),
                               ("q of Kid", None, "2026-03-30 03:00:00", "earthquake")])
    assert [r.area for r in R.strongest_area_last_week(same_mag, "2026-03-31").collect()] == [" Abe"]
    # The NULL area has the most rows and wins.
    busy = _events(spark, [("none", 1.0, "2026-01-01 00:00:00", "earthquake")] * 3
                   + [("q of Abe", 9.0, "2026-01-01 00:00:00", "earthquake")] * 2)
    assert [tuple(r) for r in R.most_active_area(busy).collect()] == [(None, 3, 1.0)]
    # Equal counts and means go to the smaller area.
    tie = _events(spark, [("q of B", 2.0, "2026-01-01 00:00:00", "quarry blast"),
                          ("q of A", 2.0, "2026-01-01 00:00:00", "earthquake")])
    assert [r.area for r in R.most_active_area(tie).collect()] == [" A"]
    assert [tuple(r) for r in R.count_by_area(tie).collect()] == [(" A", 1)]


def test_empty_table(spark):
    empty = _events(spark, [])
    assert [tuple(r) for r in R.avg_daily_count(empty).collect()] == [(None,)]
    assert R.strongest_area_last_week(empty, "2026-03-31").count() == 0
    assert R.most_active_area(empty).count() == 0


def test_reports_stay_native(spark):
    ev = _events(spark, [("a of B", 1.0, "2026-03-30 00:00:00", "earthquake")])
    plans = [R.strongest_area_last_week(ev, "2026-03-31"), R.most_active_area(ev), R.count_by_area(ev)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
