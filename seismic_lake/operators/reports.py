"""The nine reports over the event table, plus the per-day average they build on.

Each report is a plain aggregation or a top-1, so Spark runs it as a partial
aggregate before the shuffle (a hot area or day collapses to one row per task
before it moves) or as ``TakeOrderedAndProject`` (a top-1 per task, merged).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.functions import area_after_of, event_date


def _date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def with_report_columns(events: DataFrame) -> DataFrame:
    """Add ``area`` (text after the first ``of``) and ``earthquake_date`` (UTC)."""
    return events.withColumns({
        "area": area_after_of("place"),
        "earthquake_date": event_date("time"),
    })


def count_by_area(events: DataFrame, event_type: str = "earthquake") -> DataFrame:
    """Rows of exactly ``event_type`` per area; a NULL area is one group."""
    return (
        events.where(F.col("type") == event_type)
        .groupBy(area_after_of("place").alias("area"))
        .agg(F.count(F.lit(1)).alias("earthquake_count"))
    )


def avg_magnitude_by_area(events: DataFrame) -> DataFrame:
    """Mean of the non-NULL magnitudes per area, every event type included."""
    return (
        events.groupBy(area_after_of("place").alias("area"))
        .agg(F.avg(F.col("mag").cast("double")).alias("avg_mag"))
    )


def count_by_day(events: DataFrame) -> DataFrame:
    """Rows per UTC calendar day of ``time``; a NULL date is one group."""
    return (
        events.groupBy(event_date("time").alias("earthquake_date"))
        .agg(F.count(F.lit(1)).alias("earthquake_count"))
    )


def count_by_day_area(events: DataFrame) -> DataFrame:
    """Rows per UTC day and area."""
    return (
        events.groupBy(event_date("time").alias("earthquake_date"), area_after_of("place").alias("area"))
        .agg(F.count(F.lit(1)).alias("earthquake_count"))
    )


def avg_daily_count(events: DataFrame) -> DataFrame:
    """Mean of the daily row counts over the days that have rows; one row."""
    daily = count_by_day(events)
    return daily.agg(F.avg(F.col("earthquake_count").cast("double")).alias("average_earthquakes_per_day"))


def avg_count_by_day(events: DataFrame) -> DataFrame:
    """Each day's count as a double: the average of the single count per day.

    Regrouping by the key just counted by averages one value, so the count is
    cast instead of running a second aggregate.
    """
    return count_by_day(events).select(
        "earthquake_date", F.col("earthquake_count").cast("double").alias("avg_num_of_earthquakes"))


def avg_count_by_day_area(events: DataFrame) -> DataFrame:
    """Each (day, area) count as a double, the average of that single count."""
    return count_by_day_area(events).select(
        "earthquake_date", "area",
        F.col("earthquake_count").cast("double").alias("average_earthquakes_per_day_per_region"))


def trailing_window(events: DataFrame, as_of: str | _dt.date, days: int = 7,
                    time_col: str = "time") -> DataFrame:
    """Rows whose UTC event date lies in ``[as_of - days, as_of]``.

    The date test alone cannot reach the Parquet scan, so the time text is also
    bounded by the first day and the day after ``as_of``; both bounds are pushed
    down and the exact date test runs after.
    """
    end = _date(as_of)
    start = end - _dt.timedelta(days=days)
    after = end + _dt.timedelta(days=1)
    t = F.col(time_col)
    d = event_date(time_col)
    return events.where(
        (t >= F.lit(start.isoformat())) & (t < F.lit(after.isoformat()))
        & d.between(F.lit(start), F.lit(end))
    )


def strongest_area_last_week(events: DataFrame, as_of: str | _dt.date, days: int = 7) -> DataFrame:
    """Area of the strongest event in the eight days ending ``as_of``.

    NULL magnitudes rank last; equal magnitudes go to the smallest area, a
    NULL area after all others.  At most one row.
    """
    return (
        trailing_window(events, as_of, days)
        .select(area_after_of("place").alias("area"), "mag")
        .orderBy(F.desc_nulls_last("mag"), F.asc_nulls_last("area"))
        .limit(1)
        .select("area")
    )


def events_above_magnitude(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Every row with ``mag`` strictly above the threshold, compared as float."""
    return events.where(F.col("mag") > F.lit(threshold).cast("float")).select(
        area_after_of("place").alias("area"), "mag")


def most_active_area(events: DataFrame) -> DataFrame:
    """Area with the most rows; larger mean magnitude, then smaller area break ties."""
    return (
        events.groupBy(area_after_of("place").alias("area"))
        .agg(F.count(F.lit(1)).alias("frequency"), F.avg(F.col("mag").cast("double")).alias("intensity"))
        .orderBy(F.desc("frequency"), F.desc_nulls_last("intensity"), F.asc_nulls_last("area"))
        .limit(1)
    )


# Names of the nine reports in the order they are run.
GOLD_REPORTS = (
    "count_by_area",
    "avg_magnitude_by_area",
    "count_by_day",
    "count_by_day_area",
    "avg_daily_count",
    "avg_count_by_day_area",
    "strongest_area_last_week",
    "events_above_magnitude",
    "most_active_area",
)


def gold_reports(events: DataFrame, as_of: str | _dt.date) -> dict[str, DataFrame]:
    """All nine reports over one event table, keyed by report name."""
    return {
        "count_by_area": count_by_area(events),
        "avg_magnitude_by_area": avg_magnitude_by_area(events),
        "count_by_day": count_by_day(events),
        "count_by_day_area": count_by_day_area(events),
        "avg_daily_count": avg_daily_count(events),
        "avg_count_by_day_area": avg_count_by_day_area(events),
        "strongest_area_last_week": strongest_area_last_week(events, as_of),
        "events_above_magnitude": events_above_magnitude(events),
        "most_active_area": most_active_area(events),
    }


def report_row_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report: its name and the number of rows it returns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

