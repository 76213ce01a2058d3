"""Landing zone, silver snapshots and the event table on any Spark filesystem.

A slot is one endpoint's run date: ``feed``, ``source_id`` and ``run_date``.

* ``<landing>/documents``: each landed reply as one line of JSON text, with its
  ``source_id``, ``doc_id`` and ``fetched_at``; partitioned by ``feed`` and
  ``run_date``.
* ``<silver>``: the flattened event rows of each loaded slot, with ``area``;
  partitioned by slot.

Beside them, ``<landing>/failed_replies`` and ``<landing>/loads`` report which
replies could not land and what each load made of a slot.

Writes use dynamic partition overwrite, so a run replaces only its own slots.
Landing rewrites the folders of its run dates, other endpoints' replies
included: two landings of one feed and run date must not overlap.  Loads append
to the event table or replace it as a whole.
"""

from __future__ import annotations

import logging
import uuid
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismic_lake.schemas import EVENT_SCHEMA, LOADED_SCHEMA

log = logging.getLogger(__name__)

PARTITIONS = ("feed", "source_id", "run_date")
LANDING_PARTITIONS = ("feed", "run_date")
_PARTITION_FIELDS = [
    T.StructField("feed", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("run_date", T.StringType()),
]
LANDING_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
] + _PARTITION_FIELDS)
SILVER_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("area", T.StringType())] + _PARTITION_FIELDS)


def _dynamic(df: DataFrame, partitions: tuple[str, ...] = PARTITIONS):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)


def _existing(spark: SparkSession, *folders: str) -> list[str]:
    """Those of ``folders`` that exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return [f for f in folders if path(f).getFileSystem(conf).exists(path(f))]


def one_line(body) -> F.Column:
    """The same JSON value on one line.

    Valid JSON has no raw line breaks inside strings, so every line break is
    white space between tokens and can become a space.
    """
    return F.regexp_replace(body, r"[\r\n]+", " ")


def write_landing(replies: DataFrame, landing: str) -> None:
    """Land one reply per slot (``feed``, ``source_id``, ``run_date``, ``doc_id``, ``fetched_at``, ``body``).

    The replies of a run date share a folder, in few files however many
    endpoints there are; those of other slots are written again with them.
    """
    rows = replies.select("doc_id", "fetched_at", one_line(F.col("body")).alias("body"), *PARTITIONS)
    rows = rows.unionByName(_landed_beside(replies.select(*PARTITIONS), landing))
    _dynamic(rows.hint("rebalance", *LANDING_PARTITIONS), LANDING_PARTITIONS).parquet(f"{landing}/documents")


def _landed_beside(slots: DataFrame, landing: str) -> DataFrame:
    """What other slots of the run dates of ``slots`` hold; none while nothing has landed."""
    spark = slots.sparkSession
    if not _existing(spark, f"{landing}/documents"):
        return spark.createDataFrame([], LANDING_SCHEMA)
    held = read_landing(spark, landing)
    dates = [r.run_date for r in slots.select("run_date").distinct().collect()]
    new = slots.select(*[F.col(c).alias(f"_{c}") for c in PARTITIONS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PARTITIONS]
    touched = F.col("run_date").isin(dates)
    if None in dates:
        touched |= F.col("run_date").isNull()
    return held.where(touched).join(new, same, "left_anti")


def append_report(rows: DataFrame, landing: str, name: str) -> None:
    """Add rows to one of the landing zone's reports."""
    rows.write.mode("append").parquet(f"{landing}/{name}")


def _of_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """The rows of ``slots``; only partitions of their run dates are read.

    Run dates go to the driver as a filter on the scan: one short text per
    calendar day, however many endpoints there are.
    """
    dates = [r.run_date for r in slots.select("run_date").distinct().collect()]
    return rows.where(F.col("run_date").isin(dates)).join(slots.select(*PARTITIONS), list(PARTITIONS), "left_semi")


def read_landing(spark: SparkSession, landing: str, slots: DataFrame | None = None) -> DataFrame:
    """Landed replies: slot columns, ``doc_id``, ``fetched_at`` and ``body``; of ``slots`` only, if given."""
    docs = spark.read.schema(LANDING_SCHEMA).parquet(f"{landing}/documents")
    return docs if slots is None else _of_slots(docs, slots)


def landed_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """What each slot of a landing zone holds: slot, ``doc_id``, ``fetched_at``; empty if none."""
    try:
        return read_landing(spark, landing).drop("body")
    except AnalysisException:
        return spark.createDataFrame([], LANDING_SCHEMA).drop("body")


def newer_than_landed(spark: SparkSession, replies: DataFrame, landing: str) -> DataFrame:
    """Replies later (by ``fetched_at``, then ``doc_id``) than what their slot holds."""
    current = landed_manifest(spark, landing).select(
        *PARTITIONS, F.struct(F.col("fetched_at"), F.col("doc_id")).alias("_held"))
    return (replies.join(current, list(PARTITIONS), "left")
            .where(F.col("_held").isNull() | (F.struct("fetched_at", "doc_id") > F.col("_held")))
            .drop("_held"))


def write_silver(rows: DataFrame, silver: str) -> None:
    """Replace the silver partitions of the slots present in ``rows``."""
    _dynamic(rows.select(*SILVER_SCHEMA.names)).parquet(silver)


def read_silver(spark: SparkSession, silver: str, slots: DataFrame | None = None) -> DataFrame:
    """Event rows of all silver partitions, or of ``slots`` only; none while nothing was written."""
    try:
        rows = spark.read.schema(SILVER_SCHEMA).parquet(silver)
    except AnalysisException:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return rows if slots is None else _of_slots(rows, slots)


def empty_silver(spark: SparkSession, silver: str, slots: DataFrame) -> None:
    """Leave no rows in the silver partitions of ``slots``.

    A partition overwrite replaces only partitions that receive rows, so each
    of these is overwritten by itself.  Only slots that still hold rows need
    it: those whose document had events in an earlier run and has none now.
    Only the folders of ``slots`` are listed, not all of silver.
    """
    if not _existing(spark, silver):
        return
    folders = _existing(spark, *[_silver_folder(silver, slot) for slot in slots.select(*PARTITIONS).toLocalIterator()])
    if not folders:
        return
    held = spark.read.schema(SILVER_SCHEMA).option("basePath", silver).parquet(*folders)
    nothing = spark.createDataFrame([], T.StructType(SILVER_SCHEMA.fields[:-len(PARTITIONS)]))
    for slot in held.select(*PARTITIONS).distinct().collect():
        nothing.write.mode("overwrite").parquet(_silver_folder(silver, slot))


def _silver_folder(silver: str, slot: Row) -> str:
    return "/".join([silver, *[f"{name}={quote(str(slot[name]), safe=' ')}" for name in PARTITIONS]])


# ------------------------------------------------------------- event table
#
# A table given as a path is a folder of complete versions, ``version=<n>``.
# Spark marks a version as complete by the ``_SUCCESS`` file that ends its
# first write; readers take the latest complete version.  That one small file
# is the whole switch: whenever a job or its driver dies, readers find the
# version before it.  A catalog table switches by its location instead, which
# is one update of the catalog.

_MARK_COMPLETE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _is_path(table: str) -> bool:
    return "/" in table


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Number of each version of a table folder, and whether it is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(table).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.exists(path(table)):
        return {}
    names = [f.getPath().getName() for f in store.listStatus(path(table))]
    return {int(n.split("=")[1]): store.exists(path(f"{table}/{n}/_SUCCESS")) for n in names if n.startswith("version=")}


def _current(spark: SparkSession, table: str) -> str | None:
    done = [n for n, complete in _versions(spark, table).items() if complete]
    return f"{table}/version={max(done)}" if done else None


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The event table, a catalog name or a folder, as its last complete load left it."""
    if not _is_path(table):
        return spark.table(table)
    folder = _current(spark, table.rstrip("/"))
    return spark.read.parquet(folder) if folder else spark.createDataFrame([], LOADED_SCHEMA)


def append_events(rows: DataFrame, table: str) -> int:
    """Append ``rows`` to the event table, without deduplication.

    ``table`` is a folder or a catalog table name; an existing catalog table
    takes the columns it has.  Returns the number of rows appended, observed
    during the write rather than by another pass.
    """
    seen = Observation("appended_rows")
    _append(rows.observe(seen, F.count(F.lit(1)).alias("rows")), table)
    appended = seen.get["rows"]
    log.info("appended %d rows to %s", appended, table)
    return appended


def _append(out: DataFrame, table: str) -> None:
    spark = out.sparkSession
    if _is_path(table):
        table = table.rstrip("/")
        folder = _current(spark, table) or f"{table}/version={max(_versions(spark, table), default=0) + 1}"
        out.write.mode("append").option(_MARK_COMPLETE, "true").parquet(folder)
    elif spark.catalog.tableExists(table):
        out.select(*spark.table(table).columns).write.insertInto(table)
    else:
        out.write.mode("append").saveAsTable(table)


def replace_events(rows: DataFrame, table: str) -> None:
    """Replace the event table with ``rows``.

    The new version is written beside the current one, and readers see it
    only once it is complete, so a failed write or a lost driver leaves the
    table as it was.  Former versions stay, for going back; how long they are
    kept is up to the store's retention.
    """
    spark = rows.sparkSession
    if _is_path(table):
        table = table.rstrip("/")
        version = max(_versions(spark, table), default=0) + 1
        rows.write.option(_MARK_COMPLETE, "true").parquet(f"{table}/version={version}")
    elif not spark.catalog.tableExists(table):
        rows.write.saveAsTable(table)
    else:
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        folder = f"{about['Location'].rstrip('/')}.{uuid.uuid4().hex}"
        rows.select(*spark.table(table).columns).write.format(about["Provider"]).save(folder)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
