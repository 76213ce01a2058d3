"""Event identity over the key-less event table: latest revisions and load audits.

An event is the pair ``(net, code)``.  Picking one row per event is written as
an aggregate of ``max(struct(order keys..., payload))``, which Spark computes
partially before the shuffle, so an event loaded many times (reruns, overlapping
windows) shrinks to one candidate per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.functions import area_after_of
from seismic_lake.schemas import EVENT_COLUMNS, TABLE_COLUMNS


def latest_event_revisions(events: DataFrame, columns: Sequence[str] = TABLE_COLUMNS) -> DataFrame:
    """One row per ``(net, code)``: the latest revision, plus its row count.

    The kept row has the greatest ``updated`` text (NULL lowest), then the
    latest ``insert_dt``; rows still tied are compared on the remaining
    ``columns``, so the choice is deterministic.  Only ``columns`` are returned,
    and the scan reads no others beyond the keys.
    """
    payload = F.struct(
        F.col("updated").alias("_k_updated"),
        F.col("insert_dt").alias("_k_insert_dt"),
        *[F.col(c) for c in columns],
    )
    best = (
        events.where(F.col("net").isNotNull() & F.col("code").isNotNull())
        .groupBy("net", "code")
        .agg(F.max(payload).alias("_best"), F.count(F.lit(1)).alias("copies"))
    )
    return best.select(*[F.col("_best")[c].alias(c) for c in columns], "copies")


def count_by_area_latest(latest: DataFrame, event_type: str = "earthquake") -> DataFrame:
    """Events of exactly ``event_type`` at their latest revision, per area."""
    return (
        latest.where(F.col("type") == event_type)
        .groupBy(area_after_of("place").alias("area"))
        .agg(F.count(F.lit(1)).alias("earthquake_count"))
    )


def duplicate_load_audit(events: DataFrame) -> DataFrame:
    """Event revisions ``(net, code, updated)`` present more than once.

    ``loads`` counts distinct load times; ``identical`` tells whether every
    copy agrees on all columns but ``insert_dt`` (NULLs equal to NULLs).
    """
    content = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    return (
        events.where(F.col("net").isNotNull() & F.col("code").isNotNull())
        .groupBy("net", "code", "updated")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("insert_dt").alias("loads"),
            F.min(content).eqNullSafe(F.max(content)).alias("identical"),
        )
        .where(F.col("copies") > 1)
        .select("net", "code", "updated", "copies", "loads", "identical")
    )
