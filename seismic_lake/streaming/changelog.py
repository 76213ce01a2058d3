"""A stream of what changes about events: magnitude and status, old and new.

The state store keeps four values per event, those of its current revision.
Each arriving message is compared with them on the executor that holds the
event's state, so nothing earlier is read again.  Events share state entries by
the hash of their id: handing an entry to Python costs far more than
comparing a message, and most events have only a few messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seismic_lake.operators.messages import revision_rows
from seismic_lake.streaming.io import read_batches, write_batch

_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("message_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("old_mag", T.FloatType()), T.StructField("new_mag", T.FloatType()),
    T.StructField("old_status", T.StringType()), T.StructField("new_status", T.StringType()),
    T.StructField("downgrade", T.BooleanType()),
])
# The current revisions of the events of one entry, as parallel lists.
_STATE = "id array<string>, updated_ms array<long>, message_id array<long>, mag array<double>, status array<string>"
# Entries that the events are spread over.  A batch rewrites the entries it
# touches, so they must stay small; a checkpoint is bound to this number.
_ENTRIES = 1 << 12
# Stands for a missing update time, which ranks below all others.
_NO_TIME = -(1 << 63)


def _values(column: pd.Series) -> list:
    """The values of a column, with None for the missing values of pandas."""
    return column.astype(object).where(column.notna(), None).tolist()


def _changes(key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Compare the new messages of one entry's events, in order of arrival, with the events' current revisions."""
    rows = pd.concat(parts).sort_values(["received_us", "message_id"])
    current = {event: revision for event, *revision in zip(*state.get)} if state.exists else {}
    out = []
    for event, received_us, *new in zip(*[_values(rows[c]) for c in ("id", "received_us", "updated_ms", "message_id", "mag", "status")]):
        old = current.get(event)
        if old is not None:
            if new[:2] <= old[:2]:
                continue  # stale, or a replay
            if new[2:] != old[2:]:
                out.append((event, new[1], received_us, old[2], new[2], old[3], new[3]))
        current[event] = new
    state.update(tuple(map(list, zip(*[(event, *revision) for event, revision in current.items()]))))
    if out:
        yield pd.DataFrame(out, columns=["id", "message_id", "received_us", "old_mag", "new_mag", "old_status", "new_status"])


def revision_changes(stream: DataFrame) -> DataFrame:
    """One row per message of a stream that replaces its event's current revision with another magnitude or status.

    A message is current if its ``updated`` (null lowest), then ``message_id``,
    is larger than the current one's; others are stale and change nothing.
    The messages that one micro-batch brings of one entry's events are sorted in
    one task: bound a backlog by files per trigger.
    """
    rows = revision_rows(stream).select(
        "id", "message_id", F.unix_micros("received_at").alias("received_us"), "mag", "status",
        F.coalesce("updated_ms", F.lit(_NO_TIME)).alias("updated_ms"), F.pmod(F.xxhash64("id"), F.lit(_ENTRIES)).alias("entry"))
    out = "id string, message_id long, received_us long, old_mag float, new_mag float, old_status string, new_status string"
    changes = rows.groupBy("entry").applyInPandasWithState(_changes, out, _STATE, "append", GroupStateTimeout.NoTimeout)
    lower = F.coalesce(F.col("new_mag") < F.col("old_mag"), F.lit(False))
    return changes.withColumn("received_at", F.timestamp_micros("received_us")).withColumn("downgrade", lower).select(*_SCHEMA.names)


def start_revision_changelog(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Write each batch's changes to ``out`` as they arrive; a repeated batch replaces its own."""
    writer = revision_changes(stream).writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id)).start()


def revision_changelog_view(spark: SparkSession, out: str) -> DataFrame:
    """All changes written so far."""
    return read_batches(spark, out, _SCHEMA).drop("batch_id")
