"""Seismological and operational summaries over the event table.

All of them are partial-then-final aggregates on small keys (area, day, cell,
network), so a hot key such as a swarm's area is reduced within each task
before the shuffle.  Top-k reports rank only the aggregated rows.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismic_lake.functions import area_after_of, event_date
from seismic_lake.operators.reports import trailing_window

# log10(e): the numerator of the maximum-likelihood b-value estimate.
LOG10_E = 1.0 / math.log(10.0)


def _mag() -> F.Column:
    return F.col("mag").cast("double")


def mean_daily_count_by_area(events: DataFrame) -> DataFrame:
    """Per area: active days and the mean row count over those days."""
    daily = (
        events.groupBy(event_date("time").alias("d"), area_after_of("place").alias("area"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return daily.groupBy("area").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.avg(F.col("n").cast("double")).alias("avg_daily_count"),
    )


def events_last_week(events: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Every row of the eight UTC days ending ``as_of``, with its area."""
    return trailing_window(events, as_of, days).select(
        "place", "mag", "time", "type", area_after_of("place").alias("area"))


def daily_area_summary(events: DataFrame, strong: float = 5.0) -> DataFrame:
    """Per UTC day and area: rows, earthquakes, mean and largest magnitude, strong rows."""
    return (
        events.groupBy(event_date("time").alias("earthquake_date"), area_after_of("place").alias("area"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("type") == "earthquake").alias("earthquakes"),
            F.avg(_mag()).alias("avg_mag"),
            F.max("mag").alias("max_mag"),
            F.count_if(F.col("mag") > F.lit(strong).cast("float")).alias("above_5"),
        )
    )


def strongest_event_per_day(events: DataFrame) -> DataFrame:
    """The strongest row of each UTC day.

    Ties go to the earliest time, then the smallest net and code (NULLs last).
    Written as a ``min`` over a struct of sort keys so it aggregates partially;
    a window over one busy day would sort that whole day in one task.
    """
    key = F.struct(
        (-F.col("mag")).alias("neg_mag"),
        F.col("time"),
        F.col("net").isNull().alias("net_null"), F.col("net"),
        F.col("code").isNull().alias("code_null"), F.col("code"),
        F.col("mag"), F.col("place"),
    )
    best = (
        events.where(F.col("time").isNotNull() & F.col("mag").isNotNull())
        .groupBy(event_date("time").alias("earthquake_date"))
        .agg(F.min(key).alias("b"))
    )
    return best.select(
        "earthquake_date", F.col("b.mag").alias("mag"), F.col("b.time").alias("time"),
        F.col("b.net").alias("net"), F.col("b.code").alias("code"),
        area_after_of(F.col("b.place")).alias("area"),
    )


def _ranked(df: DataFrame, order: list, k: int, cols: list[str]) -> DataFrame:
    """First ``k`` rows by ``order`` with a gap-free ``rank`` from 1."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def top_areas_by_count(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` areas with the most rows; ties by area, NULL last."""
    counts = events.groupBy(area_after_of("place").alias("area")).agg(F.count(F.lit(1)).alias("events"))
    return _ranked(counts, [F.desc("events"), F.asc_nulls_last("area")], k, ["area", "events"])


def _daily_best(events: DataFrame) -> DataFrame:
    """Per UTC day, the winning (mag, area) under the strongest-area ordering."""
    key = F.struct(
        F.col("mag").isNull().alias("mag_null"), (-F.col("mag")).alias("neg_mag"),
        F.col("area").isNull().alias("area_null"), F.col("area"), F.col("mag"),
    )
    return (
        events.select(event_date("time").alias("d"), area_after_of("place").alias("area"), "mag")
        .where(F.col("d").isNotNull())
        .groupBy("d").agg(F.min(key).alias("b"))
    )


def _as_of_dates(day: F.Column, days: int, start: _dt.date, end: _dt.date) -> F.Column:
    """The as-of dates in ``[start, end]`` whose trailing window holds ``day``."""
    lo = F.greatest(day, F.lit(start))
    hi = F.least(F.date_add(day, days), F.lit(end))
    return F.when(lo <= hi, F.sequence(lo, hi))


def strongest_area_by_week(events: DataFrame, start: str, end: str, days: int = 7) -> DataFrame:
    """For each as-of date, the area and magnitude of the week's strongest row.

    Each day is first reduced to its own winner; a day's winner then competes
    in the eight as-of windows that contain it.  Work grows with days, not rows.
    """
    s, e = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    best = _daily_best(events)
    spread = best.select(F.explode(_as_of_dates(F.col("d"), days, s, e)).alias("as_of"), "b")
    return (
        spread.groupBy("as_of").agg(F.min("b").alias("b"))
        .select("as_of", F.col("b.area").alias("area"), F.col("b.mag").alias("mag"))
    )


def rolling_week_counts_by_area(events: DataFrame, start: str, end: str, days: int = 7) -> DataFrame:
    """Trailing eight-day row counts per area for each as-of date in the span."""
    s, e = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    daily = (
        events.groupBy(event_date("time").alias("d"), area_after_of("place").alias("area"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("d").isNotNull())
    )
    spread = daily.select(F.explode(_as_of_dates(F.col("d"), days, s, e)).alias("as_of"), "area", "n")
    return spread.groupBy("as_of", "area").agg(F.sum("n").alias("events"))


def magnitude_histogram(events: DataFrame, width: float = 0.5) -> DataFrame:
    """Rows per magnitude type and half-unit magnitude bin."""
    b = (F.floor(_mag() / F.lit(width)) * F.lit(width)).cast("double")
    return (
        events.where(F.col("mag").isNotNull())
        .groupBy("magType", b.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def network_daily_counts(events: DataFrame) -> DataFrame:
    """Rows per network and UTC day, reviewed rows, and the network's share of the day.

    The day total is a window over the aggregated rows, one row per network
    and day, so each window partition is as small as the number of networks.
    """
    per = (
        events.groupBy("net", event_date("time").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "reviewed").alias("reviewed"))
    )
    day_total = F.sum("events").over(Window.partitionBy("event_date"))
    return per.select("net", "event_date", "events", "reviewed",
                      (F.col("events").cast("double") / day_total).alias("share"))


def tsunami_flagged_events(events: DataFrame) -> DataFrame:
    """Tsunami-flagged events once each: largest magnitude, first time, latest place."""
    latest = F.struct(F.col("updated"), F.col("insert_dt"), F.col("place"))
    return (
        events.where((F.col("tsunami") == 1) & F.col("net").isNotNull() & F.col("code").isNotNull())
        .groupBy("net", "code")
        .agg(F.max("mag").alias("max_mag"), F.min("time").alias("time"), F.max(latest).alias("_l"))
        .select("net", "code", "max_mag", "time", F.col("_l.place").alias("place"),
                area_after_of(F.col("_l.place")).alias("area"))
    )


def alert_level_counts(events: DataFrame) -> DataFrame:
    """Rows per UTC day and alert level, alert exactly as stored."""
    return (
        events.where(F.col("alert").isNotNull())
        .groupBy(event_date("time").alias("event_date"), "alert")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def depth_class(depth: F.Column) -> F.Column:
    """Focal-depth class: shallow below 70 km, intermediate below 300, else deep."""
    return (
        F.when(depth.isNull(), F.lit("unknown"))
        .when(depth < 70, F.lit("shallow"))
        .when(depth < 300, F.lit("intermediate"))
        .otherwise(F.lit("deep"))
    )


def depth_class_counts(events: DataFrame) -> DataFrame:
    """Rows per area and focal-depth class."""
    return (
        events.groupBy(area_after_of("place").alias("area"),
                       depth_class(F.col("geometry.depth")).alias("depth_class"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def spatial_grid_counts(events: DataFrame) -> DataFrame:
    """Rows per one-degree cell with mean depth and largest magnitude."""
    lon = F.col("geometry.longitude").cast("double")
    lat = F.col("geometry.latitude").cast("double")
    return (
        events.where(lon.isNotNull() & lat.isNotNull())
        .groupBy(F.floor(lon).cast("int").alias("cell_lon"), F.floor(lat).cast("int").alias("cell_lat"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg(F.col("geometry.depth").cast("double")).alias("avg_depth"),
            F.max("mag").alias("max_mag"),
        )
    )


def felt_report_summary(events: DataFrame) -> DataFrame:
    """Per area: felt-report rows, total reports, largest CDI and MMI."""
    return (
        events.where(F.col("felt").isNotNull())
        .groupBy(area_after_of("place").alias("area"))
        .agg(
            F.count(F.lit(1)).alias("felt_events"),
            F.sum(F.col("felt").cast("bigint")).alias("total_felt"),
            F.max("cdi").alias("max_cdi"),
            F.max("mmi").alias("max_mmi"),
        )
    )


def top_significance_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` events with the largest ``sig``; ties by net, then code."""
    per = (
        events.where(F.col("net").isNotNull() & F.col("code").isNotNull() & F.col("sig").isNotNull())
        .groupBy("net", "code").agg(F.max("sig").alias("sig"))
    )
    return _ranked(per, [F.desc("sig"), F.asc("net"), F.asc("code")], k, ["net", "code", "sig"])


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct ``(net, code)`` events per type exactly as stored."""
    key = F.when(F.col("net").isNotNull() & F.col("code").isNotNull(), F.struct("net", "code"))
    return events.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(key).alias("distinct_events"))


def gutenberg_richter_b_value(latest: DataFrame, mc: float = 1.0, bin_width: float = 0.01,
                              min_events: int = 50) -> DataFrame:
    """Maximum-likelihood b-value per area above the completeness magnitude.

    ``b = log10(e) / (mean - (mc - bin_width / 2))`` over earthquakes with
    ``mag >= mc`` at their latest revision; areas with fewer than
    ``min_events`` give no row.
    """
    base = (
        latest.where((F.col("type") == "earthquake") & (_mag() >= F.lit(mc)))
        .groupBy(area_after_of("place").alias("area"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(_mag()).alias("mean_mag"))
        .where(F.col("n") >= min_events)
    )
    return base.withColumn("b_value", F.lit(LOG10_E) / (F.col("mean_mag") - F.lit(mc - bin_width / 2)))


def magnitude_of_completeness(latest: DataFrame) -> DataFrame:
    """Per network, the most populated tenth-unit magnitude bin (lowest on ties)."""
    b = (F.floor((_mag() + F.lit(0.00001)) * F.lit(10)) / F.lit(10)).cast("double")
    bins = (
        latest.where(F.col("net").isNotNull() & F.col("mag").isNotNull())
        .groupBy("net", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        bins.groupBy("net")
        .agg(F.max(F.struct(F.col("n"), (-F.col("bin")).alias("neg_bin"))).alias("m"),
             F.sum("n").alias("events"))
        .select("net", (-F.col("m.neg_bin")).alias("mc"), F.col("m.n").alias("mc_events"), "events")
    )
