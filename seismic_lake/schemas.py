"""Schemas of the feed documents, the feature message stream and the event table."""

from __future__ import annotations

from pyspark.sql import types as T

# The six feed properties that hold measurements as 32-bit floats.  Feeds send
# them as JSON numbers or as numeric text, so they are read as text and cast.
FLOAT_PROPERTIES = ("mag", "cdi", "mmi", "dmin", "rms", "gap")

# Feed properties that are whole numbers in the event table.
INT_PROPERTIES = ("tz", "felt", "tsunami", "sig", "nst")

# Feed properties that are epoch milliseconds.
EPOCH_PROPERTIES = ("time", "updated")

# The 26 feed properties in event-table order, then the geometry struct.
PROPERTY_COLUMNS = (
    "place", "mag", "time", "updated", "tz", "url", "detail", "felt", "cdi", "mmi",
    "alert", "status", "tsunami", "sig", "net", "code", "ids", "sources", "types",
    "nst", "dmin", "rms", "gap", "magType", "type", "title",
)
EVENT_COLUMNS = PROPERTY_COLUMNS + ("geometry",)
TABLE_COLUMNS = EVENT_COLUMNS + ("insert_dt",)

GEOMETRY_TYPE = T.StructType([
    T.StructField("longitude", T.FloatType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("depth", T.FloatType()),
])


def _event_type(name: str) -> T.DataType:
    if name in FLOAT_PROPERTIES:
        return T.FloatType()
    if name in INT_PROPERTIES:
        return T.IntegerType()
    if name == "geometry":
        return GEOMETRY_TYPE
    return T.StringType()


# The event table as the flattener produces it: 27 nullable columns.
EVENT_SCHEMA = T.StructType([T.StructField(c, _event_type(c)) for c in EVENT_COLUMNS])

# The event table as loaded: the event columns plus the load time.
TABLE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("insert_dt", T.TimestampType())])

# The rows that loads add to an event table: the slot they come from, the event
# columns, the derived area and the load time.
LOADED_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()), T.StructField("run_date", T.StringType()), *EVENT_SCHEMA.fields,
    T.StructField("area", T.StringType()), T.StructField("insert_dt", T.TimestampType())])


def _message_property_type(name: str) -> T.DataType:
    if name in FLOAT_PROPERTIES:
        return T.StringType()
    if name in INT_PROPERTIES:
        return T.IntegerType()
    if name in EPOCH_PROPERTIES:
        return T.LongType()
    return T.StringType()


# Feed properties with typed whole numbers and the float fields kept as their text.
# This is the shape of a feature on the message stream, and the shape every
# document feature is normalised to before flattening.
PROPERTIES_TYPE = T.StructType(
    [T.StructField(c, _message_property_type(c)) for c in PROPERTY_COLUMNS])

FEATURE_GEOMETRY_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

# One feature message on the event stream.
FEATURE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", PROPERTIES_TYPE),
    T.StructField("geometry", FEATURE_GEOMETRY_TYPE),
    T.StructField("id", T.StringType()),
])

# Read schema of a feed document.  Every leaf is text so that one oddly typed
# value cannot turn the whole document into a corrupt record; the flattener
# casts each field afterwards.
_TEXT = T.StringType()
DOCUMENT_READ_SCHEMA = T.StructType([
    T.StructField("type", _TEXT),
    T.StructField("metadata", T.StructType([
        T.StructField(c, _TEXT) for c in ("generated", "url", "title", "status", "api", "count")
    ])),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", _TEXT),
        T.StructField("properties", T.StructType(
            [T.StructField(c, _TEXT) for c in PROPERTY_COLUMNS])),
        T.StructField("geometry", T.StructType([
            T.StructField("type", _TEXT),
            T.StructField("coordinates", T.ArrayType(_TEXT)),
        ])),
        T.StructField("id", _TEXT),
    ]))),
])

# A fetched reply as the feed_documents table stores it.
FEED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

FEED_SOURCE_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("window_days", T.IntegerType()),
    T.StructField("load_mode", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])


def simple_type_name(dt: T.DataType) -> str:
    """Type name as the event-table schema is written, e.g. ``struct<longitude float, ...>``."""
    if isinstance(dt, T.StructType):
        inner = ", ".join(f"{f.name} {simple_type_name(f.dataType)}" for f in dt.fields)
        return f"struct<{inner}>"
    if isinstance(dt, T.ArrayType):
        return f"array<{simple_type_name(dt.elementType)}>"
    return dt.simpleString()
