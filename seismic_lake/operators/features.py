"""Parse feed replies and flatten their features into typed event rows.

A reply body is parsed once with ``from_json`` under :data:`DOCUMENT_READ_SCHEMA`.
Features of documents and messages of the feature stream are brought to one
shape (typed whole numbers, float fields as text, coordinates as doubles) and
then flattened by the same expressions, so both paths convert alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismic_lake.functions import bad_number, epoch_ms_to_utc_text, loose_float
from seismic_lake.schemas import (
    DOCUMENT_READ_SCHEMA,
    EPOCH_PROPERTIES,
    EVENT_COLUMNS,
    FLOAT_PROPERTIES,
    INT_PROPERTIES,
    PROPERTY_COLUMNS,
)

# Reasons a reply cannot be landed or loaded, in the order they are tested.
REPLY_REASONS = ("http_status", "empty_body", "invalid_json", "malformed_feature")

# Reasons a single feature is malformed, in report order.
FEATURE_REASONS = ("no_properties", "no_geometry", "short_coordinates", "bad_number")

_WRAPPED_SCHEMA = T.StructType([
    T.StructField("v", DOCUMENT_READ_SCHEMA),
    T.StructField("_corrupt_record", T.StringType()),
])
_ELEMENTS_SCHEMA = T.ArrayType(T.StructType([]))
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowNonNumericNumbers": "true",
}


def _parse_columns(b: Column) -> tuple[Column, Column]:
    wrapped = F.from_json(F.concat(F.lit('{"v":'), b, F.lit("}")), _WRAPPED_SCHEMA, _JSON_OPTIONS)
    elements = F.from_json(F.concat(F.lit("["), b, F.lit("]")), _ELEMENTS_SCHEMA, _JSON_OPTIONS)
    return wrapped, F.size(elements)


def _one_object(wrapped: Column, n_elements: Column) -> Column:
    return (
        wrapped.isNotNull()
        & wrapped["_corrupt_record"].isNull()
        & wrapped["v"].isNotNull()
        & F.coalesce(n_elements == 1, F.lit(False))
    )


def parse_body(body: Column | str = "body") -> tuple[Column, Column]:
    """Parse a reply body; returns ``(document, is_one_object)``.

    ``from_json`` accepts trailing text after the first value, so the body is
    parsed wrapped as the value of an object (which rejects trailing text and a
    second object) and, skipping every field, as the elements of an array
    (which must then hold exactly one element).  Together they accept exactly
    one JSON object, bare ``NaN`` tokens included.
    """
    b = F.col(body) if isinstance(body, str) else body
    wrapped, n = _parse_columns(b)
    return wrapped["v"], _one_object(wrapped, n)


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed document) and ``reply_reason`` to fetched replies.

    ``reply_reason`` is the first of ``http_status``, ``empty_body`` and
    ``invalid_json`` that applies, or NULL for a landable reply.  ``doc`` is
    NULL unless the reply is landable.  The body is parsed in a projection of
    its own, so each parse runs once per reply.
    """
    wrapped, n = _parse_columns(F.col("body"))
    # Filters on the verdict would otherwise be pushed below this projection
    # with the parse inlined into them, parsing every body twice (and before
    # any repartition).  Spark does not push filters through observed metrics,
    # so the reply count observed here also keeps the parse in one place.
    parsed = replies.withColumns({"_w": wrapped, "_n": n}).observe(
        f"replies_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("replies"))
    bad_status = F.col("http_status").isNull() | (F.col("http_status") != 200)
    empty = F.col("body").rlike(r"(?U)\A\s*\z")
    reason = (
        F.when(bad_status, F.lit("http_status"))
        .when(empty, F.lit("empty_body"))
        .when(~_one_object(F.col("_w"), F.col("_n")), F.lit("invalid_json"))
    )
    return (
        parsed.withColumn("reply_reason", reason)
        .withColumn("doc", F.when(F.col("reply_reason").isNull(), F.col("_w")["v"]))
        .drop("_w", "_n")
    )


def n_features(doc: Column | str = "doc") -> Column:
    """Number of feature elements; 0 when features is NULL, absent or empty."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.coalesce(F.array_size(d["features"]), F.lit(0)).cast("int")


def _epoch(text: Column) -> Column:
    return F.coalesce(text.try_cast("bigint"), F.floor(text.try_cast("double")).cast("bigint"))


def normalize_document_feature(feature: Column) -> tuple[Column, Column]:
    """A parsed document feature as ``(properties, geometry)`` in message shape.

    Whole-number properties are cast from their text, epoch times become
    bigint, float properties stay text, and coordinates become doubles, so a
    JSON number and the same number in quotes convert alike.
    """
    p = feature["properties"]
    fields = []
    for c in PROPERTY_COLUMNS:
        v = p[c]
        if c in INT_PROPERTIES:
            v = v.try_cast("int")
        elif c in EPOCH_PROPERTIES:
            v = _epoch(v)
        fields.append(v.alias(c))
    props = F.when(p.isNotNull(), F.struct(*fields))
    g = feature["geometry"]
    coords = F.transform(g["coordinates"], lambda x: x.try_cast("double"))
    geometry = F.when(g.isNotNull(), F.struct(g["type"].alias("type"), coords.alias("coordinates")))
    return props, geometry


def feature_reasons(props: Column, geometry: Column) -> Column:
    """Array of the reasons a feature is malformed, in :data:`FEATURE_REASONS` order."""
    coords = geometry["coordinates"]
    any_bad = F.lit(False)
    for c in FLOAT_PROPERTIES:
        any_bad = any_bad | F.coalesce(bad_number(props[c]), F.lit(False))
    return F.array_compact(F.array(
        F.when(props.isNull(), F.lit("no_properties")),
        F.when(geometry.isNull(), F.lit("no_geometry")),
        F.when(geometry.isNotNull() & (coords.isNull() | (F.size(coords) < 3)), F.lit("short_coordinates")),
        F.when(props.isNotNull() & any_bad, F.lit("bad_number")),
    ))


def event_columns(props: Column, geometry: Column) -> list[Column]:
    """The 27 typed event columns of a feature in message shape."""
    out = []
    for c in PROPERTY_COLUMNS:
        v = props[c]
        if c in FLOAT_PROPERTIES:
            v = loose_float(v)
        elif c in EPOCH_PROPERTIES:
            v = epoch_ms_to_utc_text(v)
        out.append(v.alias(c))
    coords = geometry["coordinates"]
    out.append(F.struct(
        F.get(coords, 0).cast("float").alias("longitude"),
        F.get(coords, 1).cast("float").alias("latitude"),
        F.get(coords, 2).cast("float").alias("depth"),
    ).alias("geometry"))
    return out


def flatten_messages(messages: DataFrame, keep: tuple[str, ...] = ("message_id", "id")) -> DataFrame:
    """Well-formed feature messages as ``keep`` plus the 27 event columns."""
    p, g = F.col("properties"), F.col("geometry")
    return (
        messages.where(F.size(feature_reasons(p, g)) == 0)
        .select(*keep, *event_columns(p, g))
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Feature messages the flattener leaves out, with their reasons."""
    return (
        messages.select("message_id", "id", "received_at",
                        feature_reasons(F.col("properties"), F.col("geometry")).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


__all__ = [
    "REPLY_REASONS",
    "FEATURE_REASONS",
    "EVENT_COLUMNS",
    "parse_body",
    "classify_replies",
    "n_features",
    "normalize_document_feature",
    "feature_reasons",
    "event_columns",
    "flatten_messages",
    "malformed_messages",
]
