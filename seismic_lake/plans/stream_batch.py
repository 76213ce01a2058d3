"""Batch jobs over the feature message stream table (``quake_features``)
and the area rules over the distinct places of the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismic_lake import functions as C
from seismic_lake.operators import messages as M
from seismic_lake.operators.features import flatten_messages, malformed_messages
from seismic_lake.schemas import EVENT_COLUMNS, FLOAT_PROPERTIES, PROPERTY_COLUMNS
from seismic_lake.sources.files import write_parquet
from seismic_lake.sources.tables import read_table, run_dir


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quake_features")


def flatten_features(spark: SparkSession, root: str) -> DataFrame:
    return flatten_messages(messages(spark, root))


def malformed_feature_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every malformed message with its reasons to a quarantine table; read it back."""
    out = run_dir(spark, "malformed_feature_quarantine") + "/quarantine"
    write_parquet(malformed_messages(messages(spark, root)), out)
    return spark.read.parquet(out)


def loose_number_cast(spark: SparkSession, root: str) -> DataFrame:
    return M.loose_number_cast(messages(spark, root))


def event_time_utc(spark: SparkSession, root: str) -> DataFrame:
    return M.event_time_utc(messages(spark, root))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    return M.revision_history(messages(spark, root))


def event_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of an event with the time it was valid, to rerun reports as of any moment."""
    return M.event_versions(messages(spark, root))


def daily_report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's first report differs from today's figures, as events arrive late, are revised or deleted."""
    return M.daily_report_restatements(M.event_versions(messages(spark, root)))


def review_latency(spark: SparkSession, root: str) -> DataFrame:
    return M.review_latency(messages(spark, root))


def magnitude_revision_model(spark: SparkSession, root: str) -> DataFrame:
    return M.magnitude_revision_model(messages(spark, root))


def repeat_safe_load(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the message stream into a table keyed by id, then load it again.

    Each merge writes a new version next to the one it reads; the second,
    repeated load must leave the table as the first one left it.
    """
    base = run_dir(spark, "repeat_safe_load")
    batch = M.latest_by_id(messages(spark, root))
    write_parquet(M.merge_latest(None, batch), f"{base}/v1")
    write_parquet(M.merge_latest(spark.read.parquet(f"{base}/v1"), batch), f"{base}/v2")
    return M.latest_view(spark.read.parquet(f"{base}/v2"))


def _places(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quake_events")


def area_after_of(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_place_areas(_places(spark, root), C.area_after_of)


def area_last_comma(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_place_areas(_places(spark, root), C.area_last_comma)


def area_last_comma_or_unknown(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_place_areas(_places(spark, root), C.area_last_comma_or_unknown)


def clean_area(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_place_areas(_places(spark, root), C.clean_area, "clean_area")


# Reference SQL (DuckDB dialect).  DuckDB's regular expressions are RE2, whose
# \s is ASCII only, so Unicode white space is spelled as a class: \s, vertical
# tab, next line and the separator categories.
_WS = r"[\s\x0B\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


_NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _double(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, {_NUMBER}) THEN TRY_CAST({t} AS DOUBLE) END)"


def float_sql(t: str) -> str:
    """DuckDB expression: numeric text to FLOAT, NULL unless a finite decimal number."""
    return _float(t)


def _float(t: str) -> str:
    d = _double(t)
    return f"(CASE WHEN isfinite({d}) THEN {d}::FLOAT END)"


def _bad(t: str) -> str:
    d = _double(t)
    return f"({t} IS NOT NULL AND ({d} IS NULL OR NOT isfinite({d})))"


def _utc(ms: str) -> str:
    return f"strftime(epoch_ms({ms}), '%Y-%m-%d %H:%M:%S')"


_BAD_ANY = " OR ".join(_bad(f"properties.{c}") for c in FLOAT_PROPERTIES)
_REASONS = (
    "list_filter([CASE WHEN properties IS NULL THEN 'no_properties' END, "
    "CASE WHEN geometry IS NULL THEN 'no_geometry' END, "
    "CASE WHEN geometry IS NOT NULL AND (geometry.coordinates IS NULL OR len(geometry.coordinates) < 3) "
    "THEN 'short_coordinates' END, "
    f"CASE WHEN properties IS NOT NULL AND ({_BAD_ANY}) THEN 'bad_number' END], lambda x: x IS NOT NULL)"
)


def _event_select(prefix: str = "properties") -> str:
    cols = []
    for c in PROPERTY_COLUMNS:
        v = f"{prefix}.{c}"
        if c in FLOAT_PROPERTIES:
            v = _float(v)
        elif c in ("time", "updated"):
            v = _utc(v)
        cols.append(f"{v} AS \"{c}\"")
    cols.append("struct_pack(longitude := geometry.coordinates[1]::FLOAT, latitude := geometry.coordinates[2]::FLOAT, "
                "depth := geometry.coordinates[3]::FLOAT) AS geometry")
    return ", ".join(cols)


WELL_FORMED_SQL = f"SELECT * FROM quake_features WHERE len({_REASONS}) = 0"
_WELL_FORMED = WELL_FORMED_SQL

FLATTEN_FEATURES_SQL = f"SELECT message_id, id, {_event_select()} FROM ({_WELL_FORMED})"

MALFORMED_FEATURE_QUARANTINE_SQL = f"""
SELECT message_id, id, received_at, reasons FROM (SELECT *, {_REASONS} AS reasons FROM quake_features)
WHERE len(reasons) > 0
"""

LOOSE_NUMBER_CAST_SQL = (
    "SELECT message_id, id, "
    + ", ".join(f"{_float('properties.' + c)} AS {c}" for c in FLOAT_PROPERTIES)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN {_bad('properties.' + c)} THEN '{c}' END" for c in FLOAT_PROPERTIES)
    + "], lambda x: x IS NOT NULL) AS bad_fields FROM quake_features WHERE properties IS NOT NULL"
)

EVENT_TIME_UTC_SQL = f"""
SELECT message_id, id, {_utc('properties.time')} AS time_utc, {_utc('properties.updated')} AS updated_utc,
       CAST(epoch_ms(properties.time) AS DATE) AS event_date
FROM quake_features WHERE properties IS NOT NULL
"""

_REVISIONS = f"""
SELECT DISTINCT id, message_id, received_at, properties.updated AS updated_ms, properties.time AS time_ms,
       {_float('properties.mag')} AS mag, properties.status AS status, properties.net AS net
FROM ({_WELL_FORMED})
"""

REVISION_HISTORY_SQL = f"""
SELECT id, count(DISTINCT message_id)::BIGINT AS revisions,
       arg_min(updated_ms, (updated_ms IS NOT NULL, updated_ms, message_id)) AS first_updated_ms,
       arg_max(updated_ms, (updated_ms IS NOT NULL, updated_ms, message_id)) AS last_updated_ms,
       arg_min(mag, (updated_ms IS NOT NULL, updated_ms, message_id)) AS first_mag,
       arg_max(mag, (updated_ms IS NOT NULL, updated_ms, message_id)) AS last_mag,
       arg_max(status, (updated_ms IS NOT NULL, updated_ms, message_id)) AS final_status,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({_REVISIONS}) GROUP BY id
"""

REVIEW_LATENCY_SQL = f"""
SELECT net, count(*)::BIGINT AS reviewed_events, avg(h) AS avg_hours, max(h) AS max_hours FROM (
  SELECT arg_min(net, (updated_ms, message_id)) AS net,
         (arg_min(updated_ms, (updated_ms, message_id)) - arg_min(time_ms, (updated_ms, message_id)))::DOUBLE
           / 3600000.0 AS h,
         arg_min(time_ms IS NULL, (updated_ms, message_id)) AS time_null
  FROM ({_REVISIONS}) WHERE status = 'reviewed' AND updated_ms IS NOT NULL GROUP BY id)
WHERE NOT time_null AND net IS NOT NULL GROUP BY net
"""

_FIRST_OF = """arg_min({v}, CASE WHEN status = '{s}' THEN (updated_ms IS NULL, updated_ms, message_id) END)"""

MAGNITUDE_REVISION_MODEL_SQL = f"""
SELECT net, regr_count(y, x)::BIGINT AS pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       sqrt(greatest(0, regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / regr_sxx(y, x)) / regr_count(y, x))
         AS rmse
FROM (
  SELECT {_FIRST_OF.format(v='net', s='reviewed')} AS net,
         {_FIRST_OF.format(v='mag::DOUBLE', s='automatic')} AS x,
         {_FIRST_OF.format(v='mag::DOUBLE', s='reviewed')} AS y
  FROM ({_REVISIONS}) GROUP BY id)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY net HAVING regr_count(y, x) >= 10 AND regr_sxx(y, x) > 0
"""

REPEAT_SAFE_LOAD_SQL = f"""
SELECT id, {", ".join('"' + c + '"' for c in EVENT_COLUMNS)}, revisions FROM (
  SELECT message_id, id, {_event_select()},
         row_number() OVER (PARTITION BY id ORDER BY properties.updated DESC NULLS LAST, message_id DESC) AS rn,
         count(DISTINCT message_id) OVER (PARTITION BY id)::BIGINT AS revisions
  FROM ({_WELL_FORMED}))
WHERE rn = 1
"""

AREA_AFTER_OF_SQL = "SELECT DISTINCT place, string_split(place, 'of')[2] AS area FROM quake_events"

AREA_LAST_COMMA_SQL = f"""
SELECT DISTINCT place, CASE WHEN contains(place, ',') THEN {_strip("string_split(place, ',')[-1]")}
                            ELSE place END AS area
FROM quake_events
"""

AREA_LAST_COMMA_OR_UNKNOWN_SQL = f"""
SELECT DISTINCT place, CASE WHEN contains(place, ',') THEN {_strip("string_split(place, ',')[-1]")}
                            ELSE 'Unknown' END AS area
FROM quake_events
"""

_PREFIX = "'^(?i)[0-9]+(?:\\.[0-9]+)?" + _WS + "*km" + _WS + "+[nsew]{1,3}" + _WS + "+of" + _WS + "+'"

CLEAN_AREA_SQL = f"""
SELECT DISTINCT place, {_strip("regexp_replace(" + _strip("place") + ", " + _PREFIX + ", '')")}
       AS clean_area
FROM quake_events
"""
