"""What follows from comparing an endpoint's landed documents with each other.

An endpoint is fetched again and again, and each document lists the events of
the last ``window_days`` days.  The documents of one endpoint are few (one per
run date), so they are put in order by narrow rows; events never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismic_lake.functions.time import utc_text_to_seconds

_DAY = 86_400_000_000  # microseconds; a day of 24 hours whatever the session's zone


def _window_start(fetched_at: Column, days: Column) -> Column:
    """Microseconds since 1970 at which a document's window begins."""
    return F.unix_micros(fetched_at) - days.cast("long") * _DAY


def coverage_gaps(documents: DataFrame) -> DataFrame:
    """Spans of time that none of an endpoint's documents covers.

    ``documents`` has ``source_id``, ``fetched_at`` and ``window_days`` of each
    loadable document.  Windows that touch leave no gap.  A document without a
    fetch time or a window of at least one day covers nothing.
    """
    spans = documents.where("fetched_at is not null and window_days > 0").select(
        "source_id", _window_start(F.col("fetched_at"), F.col("window_days")).alias("start"), F.unix_micros("fetched_at").alias("end"))
    before = Window.partitionBy("source_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("covered_to", F.max("end").over(before)).where("start > covered_to")
            .select("source_id", F.timestamp_micros("covered_to").alias("gap_start"), F.timestamp_micros("start").alias("gap_end")))


def snapshot_changes(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Events added, revised or withdrawn from each snapshot of an endpoint to its next.

    ``rows`` has the event rows of all loadable documents with ``source_id``,
    ``run_date`` and ``fetched_at``; ``sources`` has each endpoint's
    ``window_days``.  A document without rows is no snapshot.  An event that is no
    longer listed was withdrawn only if it is still inside the window; an event
    without a time is taken to have left it.

    Each event is sent to its own snapshot and to the next one, where both
    listings meet in one aggregate: no snapshot is joined with another.
    """
    by_date = Window.partitionBy("source_id").orderBy("run_date")
    slots = (rows.groupBy("source_id", "run_date").agg(F.max("fetched_at").alias("fetched_at"))
             .join(sources.select("source_id", "window_days"), "source_id")
             .withColumn("starts", _window_start(F.col("fetched_at"), F.col("window_days")))
             .select("source_id", "run_date", "starts", F.lag("run_date").over(by_date).alias("previous"),
                     F.lead(F.struct("run_date", "starts")).over(by_date).alias("next")))
    listed = (rows.where("net is not null and code is not null").groupBy("source_id", "run_date", "net", "code")
              .agg(F.max(F.struct("updated", "time", "mag", "status")).alias("event")))
    nothing = F.lit(None)
    here = F.struct("run_date", "starts", nothing.alias("old"), F.col("event").alias("new"))
    there = F.struct("next.run_date", "next.starts", F.col("event").alias("old"), nothing.alias("new"))
    sides = listed.join(slots, ["source_id", "run_date"]).select("source_id", "net", "code", F.explode(F.array_compact(F.array(
        F.when(F.col("previous").isNotNull(), here), F.when(F.col("next").isNotNull(), there)))).alias("s"))
    both = sides.groupBy("source_id", "s.run_date", "net", "code").agg(
        F.max("s.starts").alias("starts"), F.max("s.old").alias("old"), F.max("s.new").alias("new"))
    same = F.lit(True)
    for name in ("updated", "mag", "status"):
        same &= F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    inside = utc_text_to_seconds(F.col("old.time")) * 1_000_000 > F.col("starts")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), F.when(inside, "withdrawn")).when(~same, "revised"))
    return both.withColumn("change", change).where("change is not null").select(
        "source_id", "run_date", "net", "code", "change", F.col("old.mag").alias("old_mag"), F.col("new.mag").alias("new_mag"),
        F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status"))
