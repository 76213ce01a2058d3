"""Analysis jobs over the event table (``quake_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismic_lake.operators import analytics as A
from seismic_lake.operators import approx as X
from seismic_lake.operators import audit as Q
from seismic_lake.operators import revisions as V
from seismic_lake.operators.sequences import aftershock_sequences as _sequences
from seismic_lake.operators.sequences import sequence_summary as _summary
from seismic_lake.plans.gold import AS_OF, EVENTS_WITH_AREA_SQL, events
from seismic_lake.schemas import EVENT_COLUMNS, PROPERTY_COLUMNS, TABLE_SCHEMA
from seismic_lake.sources.files import read_json_lines, write_json_lines, write_parquet
from seismic_lake.sources.tables import run_dir

# The span of as-of dates the rolling reports cover over the bundled tables.
SPAN_START = "2026-01-01"
SPAN_END = "2026-03-31"


def latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest revision per event, written to a new folder and read back.

    Writing cuts the lineage and gives later steps a table of one row per
    event, never written over the table being read.
    """
    out = run_dir(spark, "latest_event_revisions")
    write_parquet(V.latest_event_revisions(events(spark, root)), out)
    return spark.read.parquet(out)


def latest_event_revisions(spark: SparkSession, root: str) -> DataFrame:
    return latest(spark, root)


def count_by_area_latest(spark: SparkSession, root: str) -> DataFrame:
    return V.count_by_area_latest(V.latest_event_revisions(events(spark, root), ["place", "type"]))


def duplicate_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return V.duplicate_load_audit(events(spark, root))


def mean_daily_count_by_area(spark: SparkSession, root: str) -> DataFrame:
    return A.mean_daily_count_by_area(events(spark, root))


def events_last_week(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return A.events_last_week(events(spark, root), as_of)


def daily_area_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_area_summary(events(spark, root))


def strongest_event_per_day(spark: SparkSession, root: str) -> DataFrame:
    return A.strongest_event_per_day(events(spark, root))


def top_areas_by_count(spark: SparkSession, root: str) -> DataFrame:
    return A.top_areas_by_count(events(spark, root))


def strongest_area_by_week(spark: SparkSession, root: str) -> DataFrame:
    return A.strongest_area_by_week(events(spark, root), SPAN_START, SPAN_END)


def rolling_week_counts_by_area(spark: SparkSession, root: str) -> DataFrame:
    return A.rolling_week_counts_by_area(events(spark, root), SPAN_START, SPAN_END)


def magnitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.magnitude_histogram(events(spark, root))


def network_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.network_daily_counts(events(spark, root))


def tsunami_flagged_events(spark: SparkSession, root: str) -> DataFrame:
    return A.tsunami_flagged_events(events(spark, root))


def alert_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_level_counts(events(spark, root))


def depth_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.depth_class_counts(events(spark, root))


def spatial_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.spatial_grid_counts(events(spark, root))


def felt_report_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.felt_report_summary(events(spark, root))


def top_significance_events(spark: SparkSession, root: str) -> DataFrame:
    return A.top_significance_events(events(spark, root))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.event_type_counts(events(spark, root))


def gutenberg_richter_b_value(spark: SparkSession, root: str) -> DataFrame:
    return A.gutenberg_richter_b_value(V.latest_event_revisions(events(spark, root), ["place", "mag", "type"]))


def magnitude_of_completeness(spark: SparkSession, root: str) -> DataFrame:
    return A.magnitude_of_completeness(V.latest_event_revisions(events(spark, root), ["mag", "net"]))


def approx_distinct_events_by_day(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_events_by_day(events(spark, root))


def approx_distinct_areas_by_network(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_areas_by_network(events(spark, root))


def approx_magnitude_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_magnitude_quantiles(events(spark, root))


def approx_top_areas(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_top_areas(events(spark, root))


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    return Q.null_audit(events(spark, root))


def schema_conformance_check(spark: SparkSession, root: str) -> DataFrame:
    """Schema report of the event table; raises when any column differs."""
    return Q.check_schema(spark, events(spark, root))


def export_events_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the event table as JSON lines, rerun the export over it, and read it back.

    The second write replaces the first, as a rerun does, so the folder holds
    each row once.
    """
    out = run_dir(spark, "export_events_json") + "/events"
    for _ in range(2):
        write_json_lines(events(spark, root), out)
    return read_json_lines(spark, out, TABLE_SCHEMA)


def aftershock_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Space-time sequences over the latest revision of each event."""
    return _sequences(spark, latest(spark, root))


def sequence_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, time span and mainshock of every sequence of two or more events."""
    events_latest = latest(spark, root)
    return _summary(_sequences(spark, events_latest), events_latest)


# Reference SQL (DuckDB dialect) for the analysis jobs; see gold.EVENTS_WITH_AREA_SQL.
_BASE = EVENTS_WITH_AREA_SQL

# Rows tied on updated and insert_dt are ordered by the remaining columns, as
# the Spark job's max over a struct of all columns does.
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in EVENT_COLUMNS)

LATEST_EVENT_REVISIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT * EXCLUDE (area, d),
         count(*) OVER (PARTITION BY net, code)::BIGINT AS copies,
         row_number() OVER (PARTITION BY net, code
                            ORDER BY updated DESC NULLS LAST, insert_dt DESC NULLS LAST, {tie}) AS rn
  FROM ({base}) WHERE net IS NOT NULL AND code IS NOT NULL)
WHERE rn = 1
""".format(base=_BASE, tie=_TIE_BREAK)

_LATEST_WITH_AREA = (
    "SELECT *, string_split(place, 'of')[2] AS area FROM (" + LATEST_EVENT_REVISIONS_SQL + ")"
)

COUNT_BY_AREA_LATEST_SQL = f"""
SELECT area, count(*)::BIGINT AS earthquake_count FROM ({_LATEST_WITH_AREA})
WHERE type = 'earthquake' GROUP BY area
"""

_CONTENT = ", ".join(EVENT_COLUMNS)

DUPLICATE_LOAD_AUDIT_SQL = f"""
SELECT net, code, updated, count(*)::BIGINT AS copies,
       count(DISTINCT insert_dt)::BIGINT AS loads,
       count(DISTINCT ({_CONTENT})) = 1 AS identical
FROM quake_events WHERE net IS NOT NULL AND code IS NOT NULL
GROUP BY net, code, updated HAVING count(*) > 1
"""

MEAN_DAILY_COUNT_BY_AREA_SQL = f"""
SELECT area, count(*)::BIGINT AS active_days, avg(n::DOUBLE) AS avg_daily_count
FROM (SELECT d, area, count(*) AS n FROM ({_BASE}) GROUP BY d, area) GROUP BY area
"""

EVENTS_LAST_WEEK_SQL = f"""
SELECT place, mag, time, type, area FROM ({_BASE})
WHERE d BETWEEN DATE '{AS_OF}' - 7 AND DATE '{AS_OF}'
"""

DAILY_AREA_SUMMARY_SQL = f"""
SELECT d AS earthquake_date, area, count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE type = 'earthquake'))::BIGINT AS earthquakes,
       avg(mag::DOUBLE) AS avg_mag, max(mag) AS max_mag,
       (count(*) FILTER (WHERE mag > 5::FLOAT))::BIGINT AS above_5
FROM ({_BASE}) GROUP BY d, area
"""

STRONGEST_EVENT_PER_DAY_SQL = f"""
SELECT earthquake_date, mag, time, net, code, area FROM (
  SELECT d AS earthquake_date, mag, time, net, code, area,
         row_number() OVER (PARTITION BY d ORDER BY mag DESC, time ASC, net ASC NULLS LAST,
                            code ASC NULLS LAST, place ASC NULLS FIRST) AS rn
  FROM ({_BASE}) WHERE time IS NOT NULL AND mag IS NOT NULL)
WHERE rn = 1
"""

TOP_AREAS_BY_COUNT_SQL = f"""
SELECT rank, area, events FROM (
  SELECT (row_number() OVER (ORDER BY events DESC, area ASC NULLS LAST))::INTEGER AS rank, area, events
  FROM (SELECT area, count(*)::BIGINT AS events FROM ({_BASE}) GROUP BY area))
WHERE rank <= 10
"""

_SPAN_DAYS = f"""
SELECT unnest(generate_series(DATE '{SPAN_START}', DATE '{SPAN_END}', INTERVAL 1 DAY))::DATE AS as_of
"""

STRONGEST_AREA_BY_WEEK_SQL = f"""
SELECT as_of, area, mag FROM (
  SELECT s.as_of, e.area, e.mag,
         row_number() OVER (PARTITION BY s.as_of ORDER BY e.mag DESC NULLS LAST, e.area ASC NULLS LAST) AS rn
  FROM ({_SPAN_DAYS}) s JOIN ({_BASE}) e ON e.d BETWEEN s.as_of - 7 AND s.as_of)
WHERE rn = 1
"""

ROLLING_WEEK_COUNTS_BY_AREA_SQL = f"""
SELECT s.as_of, e.area, count(*)::BIGINT AS events
FROM ({_SPAN_DAYS}) s JOIN ({_BASE}) e ON e.d BETWEEN s.as_of - 7 AND s.as_of
GROUP BY s.as_of, e.area
"""

MAGNITUDE_HISTOGRAM_SQL = """
SELECT magType, (floor(mag::DOUBLE / 0.5) * 0.5)::DOUBLE AS bin_start, count(*)::BIGINT AS events
FROM quake_events WHERE mag IS NOT NULL GROUP BY 1, 2
"""

NETWORK_DAILY_COUNTS_SQL = f"""
SELECT net, d AS event_date, count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE status = 'reviewed'))::BIGINT AS reviewed,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY d) AS share
FROM ({_BASE}) GROUP BY net, d
"""

TSUNAMI_FLAGGED_EVENTS_SQL = f"""
SELECT net, code, max_mag, time, place, string_split(place, 'of')[2] AS area FROM (
  SELECT net, code, max(mag) OVER w AS max_mag, min(time) OVER w AS time, place,
         row_number() OVER (PARTITION BY net, code
                            ORDER BY updated DESC NULLS LAST, insert_dt DESC NULLS LAST) AS rn
  FROM quake_events WHERE tsunami = 1 AND net IS NOT NULL AND code IS NOT NULL
  WINDOW w AS (PARTITION BY net, code))
WHERE rn = 1
"""

ALERT_LEVEL_COUNTS_SQL = f"""
SELECT d AS event_date, alert, count(*)::BIGINT AS events
FROM ({_BASE}) WHERE alert IS NOT NULL GROUP BY d, alert
"""

DEPTH_CLASS_COUNTS_SQL = f"""
SELECT area, CASE WHEN geometry.depth IS NULL THEN 'unknown'
                  WHEN geometry.depth < 70 THEN 'shallow'
                  WHEN geometry.depth < 300 THEN 'intermediate' ELSE 'deep' END AS depth_class,
       count(*)::BIGINT AS events
FROM ({_BASE}) GROUP BY 1, 2
"""

SPATIAL_GRID_COUNTS_SQL = """
SELECT floor(geometry.longitude::DOUBLE)::INTEGER AS cell_lon,
       floor(geometry.latitude::DOUBLE)::INTEGER AS cell_lat,
       count(*)::BIGINT AS events, avg(geometry.depth::DOUBLE) AS avg_depth, max(mag) AS max_mag
FROM quake_events
WHERE geometry.longitude IS NOT NULL AND geometry.latitude IS NOT NULL
GROUP BY 1, 2
"""

FELT_REPORT_SUMMARY_SQL = f"""
SELECT area, count(*)::BIGINT AS felt_events, sum(felt)::BIGINT AS total_felt,
       max(cdi) AS max_cdi, max(mmi) AS max_mmi
FROM ({_BASE}) WHERE felt IS NOT NULL GROUP BY area
"""

TOP_SIGNIFICANCE_EVENTS_SQL = """
SELECT rank, net, code, sig FROM (
  SELECT (row_number() OVER (ORDER BY sig DESC, net ASC, code ASC))::INTEGER AS rank, net, code, sig
  FROM (SELECT net, code, max(sig) AS sig FROM quake_events
        WHERE net IS NOT NULL AND code IS NOT NULL AND sig IS NOT NULL GROUP BY net, code))
WHERE rank <= 20
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT type, count(*)::BIGINT AS events,
       count(DISTINCT CASE WHEN net IS NOT NULL AND code IS NOT NULL
                           THEN net || chr(0) || code END)::BIGINT AS distinct_events
FROM quake_events GROUP BY type
"""

GUTENBERG_RICHTER_B_VALUE_SQL = f"""
SELECT area, n, mean_mag, log10(exp(1)) / (mean_mag - 0.995) AS b_value FROM (
  SELECT area, count(*)::BIGINT AS n, avg(mag::DOUBLE) AS mean_mag FROM ({_LATEST_WITH_AREA})
  WHERE type = 'earthquake' AND mag::DOUBLE >= 1.0 GROUP BY area)
WHERE n >= 50
"""

MAGNITUDE_OF_COMPLETENESS_SQL = f"""
SELECT net, bin AS mc, n AS mc_events, events FROM (
  SELECT net, bin, n, sum(n) OVER (PARTITION BY net) AS events,
         row_number() OVER (PARTITION BY net ORDER BY n DESC, bin ASC) AS rn
  FROM (SELECT net, (floor((mag::DOUBLE + 0.00001) * 10) / 10)::DOUBLE AS bin, count(*)::BIGINT AS n
        FROM ({LATEST_EVENT_REVISIONS_SQL}) WHERE net IS NOT NULL AND mag IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""

APPROX_TOP_AREAS_SQL = f"""
SELECT area, count(*)::BIGINT AS est_events FROM ({_BASE}) GROUP BY area
HAVING count(*) >= (SELECT count(*) FROM quake_events) * 0.01
"""

_NULL_CHECKS = (
    [(c, c) for c in PROPERTY_COLUMNS]
    + [(f"geometry.{f}", f"geometry.{f}") for f in ("longitude", "latitude", "depth")]
    + [("insert_dt", "insert_dt"), ("area", "area")]
)

NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"column\", (count(*) FILTER (WHERE {expr} IS NULL))::BIGINT AS null_count, "
    f"count(*)::BIGINT AS total_rows FROM ({_BASE})"
    for name, expr in _NULL_CHECKS
)

EXPORT_EVENTS_JSON_SQL = "SELECT * FROM quake_events"
