"""Repairs of the lasting daily event table from month documents.

Day loads miss events: a day's reply fails or is malformed, an event falls
between two windows, or it is revised after its day was loaded.  Month
documents cover the same days again.  Both repairs identify an event by
``(net, code)``, compare the table with the month rows, and change nothing when
run a second time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_lake.plans import ingest
from seismic_lake.schemas import EVENT_COLUMNS, LOADED_SCHEMA
from seismic_lake.sources import landing as L
from seismic_lake.sources.tables import materialize, read_table, run_dir

EVENT_KEY = ["net", "code"]
_FIRST = ["updated", "run_date", "source_id"]


def _newest(rows: DataFrame) -> DataFrame:
    """Per event, the row with the greatest ``updated``, ``run_date`` and ``source_id``, nulls lowest."""
    rest = [c for c in ("source_id", "run_date", *EVENT_COLUMNS, "area") if c not in (*_FIRST, *EVENT_KEY)]
    best = F.max(F.struct(*_FIRST, *rest)).alias("best")
    return rows.where(F.col("net").isNotNull() & F.col("code").isNotNull()).groupBy(*EVENT_KEY).agg(best).select(*EVENT_KEY, "best.*")


def append_missed_events(spark: SparkSession, month_rows: DataFrame, table: str, loaded_at: _dt.datetime) -> DataFrame:
    """Append the events of ``month_rows`` that ``table`` does not hold; returns the rows appended.

    Events in the table stay as they are, even where the month row is newer.
    """
    held = L.read_events(spark, table).select(*EVENT_KEY)
    missed = _newest(month_rows.join(held, EVENT_KEY, "left_anti")).withColumn("insert_dt", F.lit(loaded_at).cast("timestamp"))
    missed = materialize(missed.select(*LOADED_SCHEMA.names), "missed_events")
    L.append_events(missed, table)
    return missed


def replace_outdated_events(spark: SparkSession, month_rows: DataFrame, table: str, loaded_at: _dt.datetime) -> DataFrame:
    """Replace all rows of an event in ``table`` by its newest month row where that is a later revision.

    Other rows stay, repeats included, and no event is added.  The new version
    of the table takes effect as a whole.  Returns the new rows with
    ``replaced``, the number of rows each took the place of.
    """
    events = L.read_events(spark, table)
    held = events.groupBy(*EVENT_KEY).agg(F.max("updated").alias("_updated"), F.count(F.lit(1)).alias("replaced"))
    newer = F.col("updated").isNotNull() & (F.col("_updated").isNull() | (F.col("updated") > F.col("_updated")))
    rows = _newest(month_rows).join(held, EVENT_KEY).where(newer).withColumn("insert_dt", F.lit(loaded_at).cast("timestamp"))
    rows = materialize(rows.select(*LOADED_SCHEMA.names, "replaced"), "newer_events")
    if not rows.isEmpty():
        L.replace_events(events.join(rows, EVENT_KEY, "left_anti").select(*events.columns).unionByName(rows.select(*events.columns)), table)
    return rows


def _repaired(spark: SparkSession, root: str, repair) -> DataFrame:
    """Load the daily table, then repair it from the month documents, at the time of the last reply."""
    base = run_dir(spark, "repair")
    ingest.load_days(spark, root, base)
    at = read_table(spark, root, "feed_documents").agg(F.max("fetched_at")).first()[0]
    return repair(spark, ingest.document_events(spark, root, ingest.MONTH_FEED), f"{base}/table", at)


def backfill_missed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that month documents hold but no day load brought in, as appended to the daily table."""
    return _repaired(spark, root, append_missed_events)


def refresh_event_table(spark: SparkSession, root: str) -> DataFrame:
    """Newer revisions from month documents, as they replaced rows of the daily table."""
    return _repaired(spark, root, replace_outdated_events)
