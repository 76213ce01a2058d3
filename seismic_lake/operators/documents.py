"""Fetched replies: which land, which fail, and what their documents hold.

A landing slot is ``(source_id, run_date)``; its replies apply in
``fetched_at`` order (ties by ``doc_id``) and the last landable one stays.
Checks on one document (feature count, malformed features, header fields) are
higher-order functions over its ``features`` array, so they run inside the
row and need no shuffle; only picking the winner of a slot groups by slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismic_lake.functions import area_after_of
from seismic_lake.operators.features import (
    classify_replies,
    event_columns,
    feature_reasons,
    n_features,
    normalize_document_feature,
)

SLOT = ("source_id", "run_date")


def with_feed(documents: DataFrame, sources: DataFrame, feed: str | None = None) -> DataFrame:
    """Replies with the ``feed`` of their endpoint, optionally of one feed only."""
    src = sources.select("source_id", F.col("feed").alias("_source_feed"))
    out = documents.join(src, "source_id").withColumn("feed", F.col("_source_feed")).drop("_source_feed")
    return out.where(F.col("feed") == feed) if feed is not None else out


def has_malformed_feature(doc: Column | str = "doc") -> Column:
    """True when any feature of the document is malformed; False for none."""
    d = F.col(doc) if isinstance(doc, str) else doc
    bad = F.exists(d["features"], lambda f: F.size(feature_reasons(*normalize_document_feature(f))) > 0)
    return F.coalesce(bad, F.lit(False))


def with_verdicts(replies: DataFrame) -> DataFrame:
    """Classify replies and add ``n_features``, ``malformed`` and ``reason``.

    ``reason`` is the first failing test of ``http_status``, ``empty_body``,
    ``invalid_json`` and ``malformed_feature``, or NULL for a loadable reply.
    """
    c = classify_replies(replies)
    return (
        c.withColumn("n_features", F.when(F.col("doc").isNotNull(), n_features("doc")))
        .withColumn("malformed", F.when(F.col("doc").isNotNull(), has_malformed_feature("doc")))
        .withColumn("reason", F.coalesce(
            F.col("reply_reason"), F.when(F.col("malformed"), F.lit("malformed_feature"))))
    )


def last_per_slot(replies: DataFrame, payload: list[str]) -> DataFrame:
    """The last reply of each slot by ``fetched_at`` then ``doc_id``.

    A ``max`` over a struct led by the order keys: Spark reduces each slot's
    replies within every task before the shuffle.
    """
    best = F.max(F.struct(F.col("fetched_at"), F.col("doc_id"), *[F.col(c) for c in payload]))
    picked = replies.groupBy(*SLOT).agg(best.alias("_b"))
    return picked.select(*SLOT, "_b.fetched_at", "_b.doc_id", *[F.col(f"_b.{c}") for c in payload])


def landed(replies: DataFrame, payload: list[str]) -> DataFrame:
    """What a landing zone holds after replaying ``replies``: one reply per slot.

    Only landable replies (status 200, exactly one JSON object) count; a
    failing reply leaves its slot as it was.  ``replies`` is a written table
    with a unique ``reply_row``: the last reply is found from narrow columns,
    and documents are neither sorted nor aggregated.
    """
    good = replies.where(F.col("reply_reason").isNull())
    last = good.groupBy(*SLOT).agg(F.max(F.struct("fetched_at", "doc_id", "reply_row")).alias("_last"))
    return (good.join(last.select("_last.reply_row"), "reply_row", "left_semi")
            .select(*SLOT, "fetched_at", "doc_id", *payload))


def failed_runs(verdicts: DataFrame) -> DataFrame:
    """Replies that cannot be landed or loaded, with the first reason that applies."""
    return verdicts.where(F.col("reason").isNotNull()).select("doc_id", "source_id", "feed", "run_date", "reason")


def header_fields(doc: Column | str = "doc") -> list[Column]:
    """Header fields of a parsed document, typed."""
    d = F.col(doc) if isinstance(doc, str) else doc
    m = d["metadata"]
    return [
        d["type"].alias("type"),
        m["generated"].try_cast("bigint").alias("generated"),
        m["url"].alias("url"),
        m["title"].alias("title"),
        m["status"].try_cast("int").alias("status"),
        m["api"].alias("api"),
        m["count"].try_cast("int").alias("count"),
        n_features(d).alias("n_features"),
    ]


def raw_json_scan(verdicts: DataFrame) -> DataFrame:
    """One row per parseable reply: its header fields and feature count."""
    return verdicts.where(F.col("reply_reason").isNull()).select("doc_id", *header_fields("doc"))


def explode_features(verdicts: DataFrame) -> DataFrame:
    """One row per feature element of every parseable reply, with shape checks."""
    docs = verdicts.where(F.col("reply_reason").isNull())
    exploded = docs.select("doc_id", F.posexplode(F.col("doc")["features"]).alias("pos", "f"))
    g = F.col("f")["geometry"]
    return exploded.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("f")["id"].alias("id"),
        F.col("f")["properties"].isNotNull().alias("has_properties"),
        g.isNotNull().alias("has_geometry"),
        F.when(g["coordinates"].isNotNull(), F.size(g["coordinates"])).cast("int").alias("n_coordinates"),
    )


def snapshot_header_audit(verdicts: DataFrame) -> DataFrame:
    """Header against contents per parseable reply: counts, generation lag, time range, ids."""
    docs = verdicts.where(F.col("reply_reason").isNull())
    feats = F.col("doc")["features"]
    times = F.transform(feats, lambda f: f["properties"]["time"].try_cast("bigint"))
    ids = F.filter(F.transform(feats, lambda f: f["id"]), lambda x: x.isNotNull())
    declared = F.col("doc")["metadata"]["count"].try_cast("int")
    nf = n_features("doc")
    generated = F.col("doc")["metadata"]["generated"].try_cast("bigint")
    return docs.select(
        "doc_id", "source_id", "run_date",
        declared.alias("declared_count"),
        nf.alias("n_features"),
        (declared == nf).alias("count_matches"),
        (F.unix_millis("fetched_at") - generated).alias("generated_lag_ms"),
        F.array_min(times).alias("min_time_ms"),
        F.array_max(times).alias("max_time_ms"),
        F.coalesce(F.size(F.array_distinct(ids)), F.lit(0)).cast("bigint").alias("n_distinct_ids"),
    )


def document_event_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Event rows with ``area`` for documents without malformed features.

    ``docs`` carries a parsed ``doc``; a document with any malformed feature
    gives no rows, and repeated features stay.
    """
    good = docs.where(~has_malformed_feature("doc"))
    exploded = good.select(*keep, F.explode(F.col("doc")["features"]).alias("f"))
    props, geometry = normalize_document_feature(F.col("f"))
    return exploded.select(*keep, *event_columns(props, geometry)).withColumn("area", area_after_of("place"))
