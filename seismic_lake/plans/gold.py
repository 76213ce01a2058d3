"""Report jobs over the event table (``quake_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismic_lake.operators import reports as R
from seismic_lake.sources.tables import materialize, read_table

# The as-of date the weekly reports use over the bundled tables, whose events
# end on 2026-03-31.
AS_OF = "2026-03-31"

# Columns the nine reports read; the report cache keeps only these.
_REPORT_COLUMNS = ("place", "mag", "time", "type")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quake_events")


def count_by_area(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by_area(events(spark, root))


def avg_magnitude_by_area(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_magnitude_by_area(events(spark, root))


def count_by_day(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by_day(events(spark, root))


def count_by_day_area(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by_day_area(events(spark, root))


def avg_daily_count(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_daily_count(events(spark, root))


def avg_count_by_day(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_count_by_day(events(spark, root))


def avg_count_by_day_area(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_count_by_day_area(events(spark, root))


def strongest_area_last_week(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return R.strongest_area_last_week(events(spark, root), as_of)


def events_above_magnitude(spark: SparkSession, root: str) -> DataFrame:
    return R.events_above_magnitude(events(spark, root))


def most_active_area(spark: SparkSession, root: str) -> DataFrame:
    return R.most_active_area(events(spark, root))


def reports(spark: SparkSession, root: str, as_of: str = AS_OF) -> dict[str, DataFrame]:
    """The nine reports, keyed by name, over one read of the event table.

    The table is read once: the four columns the reports use are written to
    the shared folder, and all nine reports run over that copy.  A table
    that cannot be read raises here instead of yielding empty reports.
    """
    table = materialize(events(spark, root).select(*_REPORT_COLUMNS), "report_columns")
    return R.gold_reports(table, as_of)


def gold_reports(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Run the nine reports over one read of the event table; row count per report."""
    return R.report_row_counts(reports(spark, root, as_of))


# Reference SQL (DuckDB dialect) for the reports, over a view named after each
# table.  ``string_split(...)[2]`` is the text after the first "of" (lists are
# 1-based and out-of-range gives NULL); dates come from the first ten characters.
EVENTS_WITH_AREA_SQL = (
    "SELECT *, string_split(place, 'of')[2] AS area, "
    "try_strptime(substr(time, 1, 10), '%Y-%m-%d')::DATE AS d FROM quake_events"
)

COUNT_BY_AREA_SQL = f"""
SELECT area, count(*)::BIGINT AS earthquake_count
FROM ({EVENTS_WITH_AREA_SQL}) WHERE type = 'earthquake' GROUP BY area
"""

AVG_MAGNITUDE_BY_AREA_SQL = f"""
SELECT area, avg(mag::DOUBLE) AS avg_mag FROM ({EVENTS_WITH_AREA_SQL}) GROUP BY area
"""

COUNT_BY_DAY_SQL = f"""
SELECT d AS earthquake_date, count(*)::BIGINT AS earthquake_count
FROM ({EVENTS_WITH_AREA_SQL}) GROUP BY d
"""

COUNT_BY_DAY_AREA_SQL = f"""
SELECT d AS earthquake_date, area, count(*)::BIGINT AS earthquake_count
FROM ({EVENTS_WITH_AREA_SQL}) GROUP BY d, area
"""

AVG_DAILY_COUNT_SQL = f"""
SELECT avg(n::DOUBLE) AS average_earthquakes_per_day
FROM (SELECT d, count(*) AS n FROM ({EVENTS_WITH_AREA_SQL}) GROUP BY d)
"""

AVG_COUNT_BY_DAY_SQL = f"""
SELECT earthquake_date, avg(n::DOUBLE) AS avg_num_of_earthquakes
FROM (SELECT d AS earthquake_date, count(*) AS n FROM ({EVENTS_WITH_AREA_SQL}) GROUP BY d)
GROUP BY earthquake_date
"""

AVG_COUNT_BY_DAY_AREA_SQL = f"""
SELECT earthquake_date, area, avg(n::DOUBLE) AS average_earthquakes_per_day_per_region
FROM (SELECT d AS earthquake_date, area, count(*) AS n FROM ({EVENTS_WITH_AREA_SQL}) GROUP BY d, area)
GROUP BY earthquake_date, area
"""

STRONGEST_AREA_LAST_WEEK_SQL = f"""
SELECT area FROM ({EVENTS_WITH_AREA_SQL})
WHERE d BETWEEN DATE '{AS_OF}' - 7 AND DATE '{AS_OF}'
ORDER BY mag DESC NULLS LAST, area ASC NULLS LAST LIMIT 1
"""

EVENTS_ABOVE_MAGNITUDE_SQL = f"""
SELECT area, mag FROM ({EVENTS_WITH_AREA_SQL}) WHERE mag > 5::FLOAT
"""

MOST_ACTIVE_AREA_SQL = f"""
SELECT area, count(*)::BIGINT AS frequency, avg(mag::DOUBLE) AS intensity
FROM ({EVENTS_WITH_AREA_SQL}) GROUP BY area
ORDER BY frequency DESC, intensity DESC NULLS LAST, area ASC NULLS LAST LIMIT 1
"""

_REPORT_SQL = {
    "count_by_area": COUNT_BY_AREA_SQL,
    "avg_magnitude_by_area": AVG_MAGNITUDE_BY_AREA_SQL,
    "count_by_day": COUNT_BY_DAY_SQL,
    "count_by_day_area": COUNT_BY_DAY_AREA_SQL,
    "avg_daily_count": AVG_DAILY_COUNT_SQL,
    "avg_count_by_day_area": AVG_COUNT_BY_DAY_AREA_SQL,
    "strongest_area_last_week": STRONGEST_AREA_LAST_WEEK_SQL,
    "events_above_magnitude": EVENTS_ABOVE_MAGNITUDE_SQL,
    "most_active_area": MOST_ACTIVE_AREA_SQL,
}

GOLD_REPORT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
    for name, sql in _REPORT_SQL.items()
)
