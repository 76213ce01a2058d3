"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna summary (``percentile_approx``); both keep a bounded sketch per
group, merge partially before the shuffle, and never hold a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.functions import area_after_of, event_date

# Relative standard deviation asked of HyperLogLog++.  A 5% bound on every group
# is five standard deviations at this setting.
DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_events_by_day(events: DataFrame) -> DataFrame:
    """Estimated distinct ``(net, code)`` events per UTC day, with exact row counts."""
    key = F.concat_ws("\u0000", "net", "code")
    return (
        events.where(F.col("net").isNotNull() & F.col("code").isNotNull())
        .groupBy(event_date("time").alias("event_date"))
        .agg(F.approx_count_distinct(key, DISTINCT_RSD).alias("approx_events"),
             F.count(F.lit(1)).alias("rows"))
    )


def approx_distinct_areas_by_network(events: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL areas per network, with exact row counts."""
    return (
        events.where(F.col("net").isNotNull())
        .groupBy("net")
        .agg(F.approx_count_distinct(area_after_of("place"), DISTINCT_RSD).alias("approx_areas"),
             F.count(F.lit(1)).alias("rows"))
    )


def approx_magnitude_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate magnitude quantiles per area, with the exact number of values."""
    q = F.percentile_approx(F.col("mag").cast("double"), list(quantiles), QUANTILE_ACCURACY)
    out = (
        events.where(F.col("mag").isNotNull())
        .groupBy(area_after_of("place").alias("area"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("area", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_areas(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Areas holding at least ``share`` of all rows, with their row counts.

    Counting by area is a partial aggregate whose shuffle carries one row per
    area and task, so the counts are exact at no extra cost; the total row
    count enters as a scalar subquery rather than a join.
    """
    area = area_after_of("place").alias("area")
    counts = events.groupBy(area).agg(F.count(F.lit(1)).alias("est_events"))
    total = events.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_events") >= total * F.lit(share))
