"""Operators over the feature message stream (one row per delivered message).

A message carries one revision of one event (``id``).  Replays are exact
copies with the same ``message_id``.  Picking a revision per event is a
``min``/``max`` over a struct led by the order keys, which aggregates
partially, so a busy event never gathers all its messages in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismic_lake.functions import bad_number, epoch_ms_to_utc_text, event_date, loose_float
from seismic_lake.operators.features import event_columns, feature_reasons
from seismic_lake.schemas import EVENT_COLUMNS, FLOAT_PROPERTIES


def well_formed(messages: DataFrame) -> DataFrame:
    """Messages the flattener keeps: properties, geometry, three coordinates, good numbers."""
    return messages.where(F.size(feature_reasons(F.col("properties"), F.col("geometry"))) == 0)


def loose_number_cast(messages: DataFrame) -> DataFrame:
    """The six float properties as floats, with the names of those that are not numbers."""
    p = F.col("properties")
    bad = F.array_compact(F.array(*[F.when(bad_number(p[c]), F.lit(c)) for c in FLOAT_PROPERTIES]))
    return messages.where(p.isNotNull()).select(
        "message_id", "id", *[loose_float(p[c]).alias(c) for c in FLOAT_PROPERTIES], bad.alias("bad_fields"))


def event_time_utc(messages: DataFrame) -> DataFrame:
    """Event and update times as UTC text, and the UTC event date."""
    p = F.col("properties")
    t = epoch_ms_to_utc_text(p["time"])
    return messages.where(p.isNotNull()).select(
        "message_id", "id", t.alias("time_utc"), epoch_ms_to_utc_text(p["updated"]).alias("updated_utc"),
        F.to_date(F.substring(t, 1, 10)).alias("event_date"))


def _revision_rows(messages: DataFrame) -> DataFrame:
    """Well-formed messages as (id, message_id, updated ms, received_at) plus event columns."""
    p, g = F.col("properties"), F.col("geometry")
    return well_formed(messages).select(
        "id", "message_id", "received_at", p["updated"].alias("updated_ms"), p["time"].alias("time_ms"),
        *event_columns(p, g))


def latest_by_id(messages: DataFrame) -> DataFrame:
    """Per id: the revision with the largest ``updated`` (NULL lowest), then ``message_id``.

    Carries ``updated_ms``, ``message_id`` and the set of message ids seen, so a
    later batch can be merged with :func:`merge_latest`.
    """
    return _revision_rows(messages).groupBy("id").agg(*latest_aggregates())


def latest_aggregates() -> list[F.Column]:
    """Aggregates of revision rows that :func:`latest_by_id` keeps per id."""
    best = F.max(F.struct(F.col("updated_ms"), F.col("message_id"), *[F.col(c) for c in EVENT_COLUMNS]))
    return [best.alias("_b"), F.collect_set("message_id").alias("message_ids")]


def revision_rows(messages: DataFrame) -> DataFrame:
    """Well-formed messages with ``updated_ms`` and ``time_ms`` and the event columns."""
    return _revision_rows(messages)


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` (from :func:`latest_by_id`) into ``current``, keyed by id.

    The result is the same whatever the order, overlap or repetition of the
    batches: the kept revision is a ``max`` and the message ids a set union.
    A revision older than the stored one does not replace it.
    """
    both = batch if current is None else current.unionByName(batch)
    return both.groupBy("id").agg(
        F.max("_b").alias("_b"),
        F.array_distinct(F.flatten(F.collect_list("message_ids"))).alias("message_ids"),
    )


def latest_view(state: DataFrame) -> DataFrame:
    """The upserted table as its readers see it: id, event columns, revision count."""
    return state.select("id", *[F.col(f"_b.{c}").alias(c) for c in EVENT_COLUMNS],
                        F.size("message_ids").cast("bigint").alias("revisions"))


def event_versions(messages: DataFrame) -> DataFrame:
    """Every revision that was an event's current one, with the time it was valid.

    A message becomes its event's version on arrival unless one received
    earlier or at the same moment has a larger ``updated`` (null lowest), then
    ``message_id``.  ``valid_to`` is the next version's ``valid_from``, null
    for the last, so an event's versions neither overlap nor leave gaps.

    The running maximum is taken within each event's day of arrival, on top of
    the maximum over its earlier days: an event with very many messages is
    spread over as many tasks as it has days.
    """
    day = F.floor(F.unix_seconds("received_at") / 86400).alias("day")
    rows = _revision_rows(messages).select("*", day, F.struct("updated_ms", "message_id").alias("rank"))
    rows = rows.repartition("id", "day").dropDuplicates(["id", "day", "message_id"])
    days = rows.groupBy("id", "day").agg(F.max("rank").alias("best"))
    before = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("id", "day", F.max("best").over(before).alias("earlier"))
    so_far = Window.partitionBy("id", "day").orderBy("received_at").rangeBetween(Window.unboundedPreceding, 0)
    current = (F.col("rank.message_id") == F.col("best.message_id")) & (F.col("earlier").isNull() | (F.col("rank") > F.col("earlier")))
    versions = rows.join(days, ["id", "day"]).withColumn("best", F.max("rank").over(so_far)).where(current)
    # A day's last version ends with the first version of the event's next day that has one.
    first = versions.groupBy("id", "day").agg(F.min("received_at").alias("first"))
    later = first.select("id", "day", F.lead("first").over(Window.partitionBy("id").orderBy("day")).alias("later"))
    following = F.lead("received_at").over(Window.partitionBy("id", "day").orderBy("received_at"))
    return versions.join(later, ["id", "day"]).select(
        "id", "message_id", *EVENT_COLUMNS, F.col("received_at").alias("valid_from"), F.coalesce(following, "later").alias("valid_to"))


def daily_report_restatements(versions: DataFrame) -> DataFrame:
    """Each day's first report beside today's figures for the same day.

    ``versions`` comes from :func:`event_versions`.  The first report is drawn up
    at the midnight (UTC) that ends the day and sees the versions valid then.  As
    a version belongs to one day, it alone tells whether either report counts it.
    Deleted events and those without a time are in neither.
    """
    day = event_date("time")
    rows = versions.where(F.col("time").isNotNull() & ~F.col("status").eqNullSafe("deleted")).select(
        day.alias("event_date"), "mag", F.col("valid_to").isNull().alias("final"),
        ((F.unix_date(day).cast("long") + 1) * 86_400_000_000).alias("report"),
        F.unix_micros("valid_from").alias("start"), F.unix_micros("valid_to").alias("end"))
    rows = rows.withColumn("first", (F.col("start") <= F.col("report")) & (F.col("end").isNull() | (F.col("end") > F.col("report"))))
    figures = {"events": lambda seen: F.count(F.when(seen, 1)), "avg_mag": lambda seen: F.avg(F.when(seen, F.col("mag").cast("double"))),
               "max_mag": lambda seen: F.max(F.when(seen, F.col("mag")))}
    return rows.where("first or final").groupBy("event_date").agg(
        *[figure(F.col(report)).alias(f"{report}_{name}") for name, figure in figures.items() for report in ("first", "final")])


def revision_history(messages: DataFrame) -> DataFrame:
    """Per id: revision count, first and last revision, final status, receive span."""
    rows = _revision_rows(messages)
    key = F.struct(F.col("updated_ms"), F.col("message_id"), F.col("mag"), F.col("status"))
    return rows.groupBy("id").agg(
        F.count_distinct("message_id").alias("revisions"),
        F.min(key).alias("_first"), F.max(key).alias("_last"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
    ).select(
        "id", "revisions",
        F.col("_first.updated_ms").alias("first_updated_ms"), F.col("_last.updated_ms").alias("last_updated_ms"),
        F.col("_first.mag").alias("first_mag"), F.col("_last.mag").alias("last_mag"),
        F.col("_last.status").alias("final_status"),
        "first_received_at", "last_received_at",
    )


def review_latency(messages: DataFrame) -> DataFrame:
    """Per network: events reviewed, mean and largest hours from event to first review."""
    rows = _revision_rows(messages).where((F.col("status") == "reviewed") & F.col("updated_ms").isNotNull())
    first = rows.groupBy("id").agg(
        F.min(F.struct("updated_ms", "message_id", "time_ms", "net")).alias("r"))
    hours = (F.col("r.updated_ms") - F.col("r.time_ms")).cast("double") / F.lit(3_600_000.0)
    return (
        first.where(F.col("r.time_ms").isNotNull() & F.col("r.net").isNotNull())
        .groupBy(F.col("r.net").alias("net"))
        .agg(F.count(F.lit(1)).alias("reviewed_events"), F.avg(hours).alias("avg_hours"),
             F.max(hours).alias("max_hours"))
    )


def magnitude_revision_model(messages: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Per network, least-squares ``reviewed = intercept + slope * automatic`` magnitude.

    ``x`` is the magnitude of an event's earliest automatic revision and ``y``
    that of its earliest reviewed one.  The fit uses Spark's ``regr_*``
    aggregates, which merge partially like sums.
    """
    rows = _revision_rows(messages)

    def earliest(status: str):
        k = F.struct(F.col("updated_ms").isNull().alias("n"), F.col("updated_ms"), F.col("message_id"),
                     F.col("mag").cast("double").alias("mag"), F.col("net"))
        return F.min(F.when(F.col("status") == status, k))

    pairs = (
        rows.groupBy("id").agg(earliest("automatic").alias("a"), earliest("reviewed").alias("r"))
        .select(F.col("r.net").alias("net"), F.col("a.mag").alias("x"), F.col("r.mag").alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )
    fit = pairs.groupBy("net").agg(
        F.regr_count("y", "x").alias("pairs"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
    )
    sse = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    return (
        fit.where((F.col("pairs") >= min_pairs) & (F.col("sxx") > 0))
        .select("net", F.col("pairs").cast("bigint").alias("pairs"), "slope", "intercept",
                F.sqrt(sse / F.col("pairs")).alias("rmse"))
    )


def distinct_place_areas(events: DataFrame, rule, name: str = "area") -> DataFrame:
    """One row per distinct place (NULL included) with the area ``rule`` gives it."""
    return events.select("place").distinct().select("place", rule(F.col("place")).alias(name))


__all__ = [
    "well_formed", "loose_number_cast", "event_time_utc", "latest_by_id", "merge_latest", "latest_view",
    "revision_history", "review_latency", "magnitude_revision_model", "distinct_place_areas", "revision_rows",
    "latest_aggregates", "event_versions", "daily_report_restatements",
]
