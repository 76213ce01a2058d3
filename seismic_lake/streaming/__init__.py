"""Structured Streaming jobs over the feature message stream and fetched replies.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes through an exactly-once sink: ``foreachBatch`` writes keyed by batch id,
which a restarted query overwrites with the same rows.  Results do not depend
on how the input is split into batches or in which order files arrive: replays
are dropped against earlier batches, and "first" records keep the earliest.
"""
