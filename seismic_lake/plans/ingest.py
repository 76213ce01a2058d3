"""Landing and loading jobs, and the analyses of what the landing zone holds.

``land_*`` replays fetched replies into a landing zone, ``load_*`` flattens
landed documents into silver and the event table, and ``daily_run`` does both
for every day-feed reply in fetch order.  Each job writes under a fresh folder
of the shared folder and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismic_lake.functions import area_after_of, event_date
from seismic_lake.operators import documents as D
from seismic_lake.operators import snapshots as S
from seismic_lake.operators.features import (
    classify_replies,
    event_columns,
    n_features,
    normalize_document_feature,
    parse_body,
)
from seismic_lake.schemas import EVENT_COLUMNS, LOADED_SCHEMA
from seismic_lake.sources import landing as L
from seismic_lake.sources.fetch import Fetcher, fetch_addresses, fetch_replies
from seismic_lake.sources.tables import materialize, read_table, run_dir, spread

DAY_FEED = "all_day"
MONTH_FEED = "all_month"


class RunFailed(RuntimeError):
    """A scheduled run could not land or load its reply."""


def replies(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """Fetched replies with the feed of their endpoint."""
    docs = spread(read_table(spark, root, "feed_documents"), "doc_id")
    return D.with_feed(docs, read_table(spark, root, "feed_sources"), feed)


def _classified(fetched: DataFrame, keep: list[str], *partition_by: str) -> DataFrame:
    """Replies with their verdict and ``keep``, parsed once and written with a unique ``reply_row``."""
    columns = ["doc_id", *L.PARTITIONS, "fetched_at", "reply_reason", *keep, *partition_by]
    rows = classify_replies(fetched).select(*columns, F.monotonically_increasing_id().alias("reply_row"))
    return materialize(rows, "verdicts", *partition_by)


# ---------------------------------------------------------------- landing

def _land(verdicts: DataFrame, landing: str) -> DataFrame:
    """Write the last landable reply of every slot, report the failed ones; return the slots written.

    ``verdicts`` holds classified replies with their ``body``.
    """
    failed = verdicts.where(F.col("reply_reason").isNotNull())
    L.append_report(failed.select("doc_id", *L.PARTITIONS, "fetched_at", "reply_reason"), landing, "failed_replies")
    L.write_landing(D.landed(verdicts, ["feed", "body"]), landing)
    return materialize(D.landed(verdicts, ["feed"]).select(*L.PARTITIONS), "slots")


def land(spark: SparkSession, fetched: DataFrame, landing: str) -> DataFrame:
    """Land the last landable reply of every slot in ``fetched``.

    Slots without a landable reply keep what they held.  Returns the landed
    slots, read back: slot, ``doc_id``, ``fetched_at`` and ``n_features`` of
    the landed text.
    """
    slots = _land(_classified(fetched, ["body"]), landing)
    doc, _ = parse_body("body")
    return L.read_landing(spark, landing, slots).select(
        "source_id", "feed", "run_date", "doc_id", "fetched_at", n_features(doc).alias("n_features"))


def land_run(spark: SparkSession, reply: DataFrame, landing: str) -> DataFrame:
    """Land one scheduled run's reply; raises :class:`RunFailed` if it cannot land.

    A failing reply leaves the slot's earlier landing untouched.
    """
    bad = classify_replies(reply).where(F.col("reply_reason").isNotNull()).select("doc_id", "reply_reason").take(20)
    if bad:
        raise RunFailed("; ".join(f"reply {r.doc_id}: {r.reply_reason}" for r in bad))
    return land(spark, reply, landing)


def fetch_and_land(spark: SparkSession, sources: DataFrame, landing: str, run_date: str,
                   fetcher=None) -> DataFrame:
    """Fetch every endpoint of ``sources`` once for ``run_date`` and land the replies.

    The replies are written to the landing zone's reply log first, so the
    landing reads fetched bodies back instead of fetching again on a retry.
    Returns the landed slots; failed fetches are logged and leave their slots.
    """
    log_path = f"{landing}/replies/run_date={run_date}"
    fetch_replies(sources, run_date, fetcher).drop("run_date").write.mode("append").parquet(log_path)
    fetched = spark.read.parquet(log_path).withColumn("run_date", F.lit(run_date))
    return land(spark, fetched, landing)


def fetch_feeds(addresses: DataFrame, fetcher: Fetcher | None = None) -> DataFrame:
    """Fetch every row's ``url`` in one job: the other columns, ``outcome`` and ``body``.

    ``outcome`` is ``failed`` (nothing came back, or a status other than 200;
    ``body`` is null), ``not_json`` (the text is not exactly one JSON object)
    or ``ok``.  ``body`` is the fetched text unchanged.
    """
    got = materialize(fetch_addresses(addresses, fetcher), "replies")
    failed = F.col("http_status") != 200
    outcome = F.when(failed, "failed").when(F.col("reply_reason").isNotNull(), "not_json").otherwise("ok")
    keep = [c for c in addresses.columns if c != "url"]
    return classify_replies(got).select(*keep, outcome.alias("outcome"), F.when(~failed, F.col("body")).alias("body"))


def land_daily(spark: SparkSession, root: str) -> DataFrame:
    """Replay every day-feed reply into a fresh landing zone; the landed slots."""
    return land(spark, replies(spark, root, DAY_FEED), run_dir(spark, "land_daily") + "/landing")


def land_historical(spark: SparkSession, root: str) -> DataFrame:
    """Replay every month-feed reply into a fresh landing zone; the landed slots."""
    return land(spark, replies(spark, root, MONTH_FEED), run_dir(spark, "land_historical") + "/landing")


# ---------------------------------------------------------------- loading

def _parsed_slots(spark: SparkSession, landing: str, slots: DataFrame) -> DataFrame:
    """Landed documents of ``slots``, parsed once and written with their features, feature count and verdict."""
    doc, _ = parse_body("body")
    docs = L.read_landing(spark, landing, slots).withColumn("doc", doc)
    return materialize(docs.select(
        *L.PARTITIONS, "doc_id", "fetched_at", n_features("doc").alias("n_features"),
        D.has_malformed_feature("doc").alias("malformed"), F.col("doc")["features"].alias("features")), "parsed_slots")


def load_slots(spark: SparkSession, landing: str, silver: str, table: str, slots: DataFrame,
               loaded_at: _dt.datetime | None = None, append: bool = True) -> DataFrame:
    """Flatten the landed documents of ``slots`` into silver, then into the table.

    A slot with a malformed feature is not loaded and keeps its silver
    partition; a slot without features gets an empty partition and appends
    nothing.  ``insert_dt`` is ``loaded_at``, or else the slot's fetch time,
    one value per slot.  Each slot's outcome and row count go to the landing
    zone's ``loads`` report.  Returns the rows added to the table, with slot
    and ``doc_id``.
    """
    return _load(spark, landing, silver, table, slots, loaded_at, append)[0]


def _load(spark: SparkSession, landing: str, silver: str, table: str, slots: DataFrame,
          loaded_at: _dt.datetime | None = None, append: bool = True) -> tuple[DataFrame, DataFrame]:
    parsed = _parsed_slots(spark, landing, slots)
    status = parsed.drop("features")
    good = parsed.where(~F.col("malformed"))
    features = good.select(*L.PARTITIONS, F.explode("features").alias("f"))
    props, geometry = normalize_document_feature(F.col("f"))
    rows = features.select(*L.PARTITIONS, *event_columns(props, geometry))
    # Emptied first, while silver does not yet hold the slots of this load.
    L.empty_silver(spark, silver, good.where(F.col("n_features") == 0))
    L.write_silver(rows.withColumn("area", area_after_of("place")), silver)
    slot = good.select(*L.PARTITIONS, "doc_id", "fetched_at")
    back = L.read_silver(spark, silver, slot).join(slot, list(L.PARTITIONS))
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.col("fetched_at")
    loaded = materialize(back.withColumn("insert_dt", stamp).drop("fetched_at"), "loaded")
    if append:
        L.append_events(loaded.select(*_LOAD_OUTPUT), table)
    L.append_report(status.withColumn("rows", F.when(F.col("malformed"), 0).otherwise(F.col("n_features"))), landing, "loads")
    return loaded, status


def _empty_loaded(spark: SparkSession) -> DataFrame:
    schema = L.SILVER_SCHEMA.add("doc_id", "bigint").add("insert_dt", "timestamp")
    return spark.createDataFrame([], schema)


_LOAD_OUTPUT = LOADED_SCHEMA.names


def load_days(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Land every day-feed reply, then load each landed slot into ``base/table``; the rows appended."""
    slots = _land(_classified(replies(spark, root, DAY_FEED), ["body"]), f"{base}/landing")
    return load_slots(spark, f"{base}/landing", f"{base}/silver", f"{base}/table", slots)


def load_daily(spark: SparkSession, root: str) -> DataFrame:
    """The event table after landing every day-feed reply and loading each landed slot."""
    return load_days(spark, root, run_dir(spark, "load_daily")).select(*_LOAD_OUTPUT)


def load_historical(spark: SparkSession, root: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Full load: replace the table with each month endpoint's latest loadable month document."""
    return full_load(spark, replies(spark, root, MONTH_FEED), run_dir(spark, "load_historical"), loaded_at)


def full_load(spark: SparkSession, fetched: DataFrame, base: str,
              loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Replace ``base/table`` with the latest loadable landed document of each endpoint.

    Replies land under ``base/landing`` and every loadable slot is written to
    ``base/silver`` first; the table is then replaced from silver only, so bad
    input fails before the table is touched.  The latest loadable slot may be
    an empty document, and then its endpoint contributes no rows.
    ``loaded_at`` defaults to the latest fetch time among the picked replies.
    """
    landing, silver, table = f"{base}/landing", f"{base}/silver", f"{base}/table"
    slots = _land(_classified(fetched, ["body"]), landing)
    loaded, status = _load(spark, landing, silver, table, slots, append=False)
    if status.isEmpty():
        return _empty_loaded(spark).select(*_LOAD_OUTPUT)
    # The latest loadable slot per endpoint, even when its document is empty.
    latest = status.where(~F.col("malformed")).groupBy("source_id").agg(F.max("run_date").alias("run_date"))
    picked = loaded.join(latest, ["source_id", "run_date"], "left_semi")
    if loaded_at is None:
        loaded_at = status.join(latest, ["source_id", "run_date"], "left_semi").agg(F.max("fetched_at")).first()[0]
    L.replace_events(picked.withColumn("insert_dt", F.lit(loaded_at).cast("timestamp")).select(*_LOAD_OUTPUT), table)
    return L.read_events(spark, table)


def run_day(spark: SparkSession, fetched: DataFrame, run_date: str, loaded_at: _dt.datetime,
            landing: str, silver: str, table: str) -> DataFrame:
    """One scheduled run: land the replies of ``run_date``, then load the slots that landed.

    ``fetched`` holds replies with their ``feed``.  Landing, silver and table
    last from run to run.  A reply that cannot land loads nothing, and running
    a date again appends again.  Each slot's outcome and row count go to the
    landing zone's reports.  Returns the appended rows.
    """
    day = _classified(fetched.where(F.col("run_date") == run_date), ["body"])
    return _land_and_load(spark, day, landing, silver, table, loaded_at)


def run_one_day(spark: SparkSession, root: str) -> DataFrame:
    """The event table after the scheduled runs of the two latest run dates, one call each.

    A run's load time is its last reply's fetch time.
    """
    base = run_dir(spark, "run_one_day")
    fetched = replies(spark, root, DAY_FEED)
    days = fetched.groupBy("run_date").agg(F.max("fetched_at").alias("at")).orderBy(F.desc("run_date")).limit(2).collect()
    for day in reversed(days):
        run_day(spark, fetched, day.run_date, day["at"], f"{base}/landing", f"{base}/silver", f"{base}/table")
    return L.read_events(spark, f"{base}/table")


def _land_and_load(spark: SparkSession, verdicts: DataFrame, landing: str, silver: str, table: str,
                   loaded_at: _dt.datetime | None = None) -> DataFrame:
    return load_slots(spark, landing, silver, table, _land(verdicts, landing), loaded_at)


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay every day-feed reply as a scheduled run: land it, then load it.

    Runs of one slot apply in fetch order; slots are independent, so the k-th
    run of every slot forms one wave, and each wave lands, then loads.  A run
    whose reply cannot land loads nothing; a rerun appends again.  The load
    time of a run is its reply's fetch time.  Returns all appended rows.
    """
    base = run_dir(spark, "daily_run")
    landing, silver, table = f"{base}/landing", f"{base}/silver", f"{base}/table"
    fetched = replies(spark, root, DAY_FEED)
    order = Window.partitionBy(*D.SLOT).orderBy("fetched_at", "doc_id")
    waves = fetched.select("doc_id", F.row_number().over(order).alias("wave"))
    # Classified and written once with a folder per wave, so that no wave reads the replies of another.
    by_wave = _classified(fetched.join(waves, "doc_id"), ["body"], "wave")
    out = None
    for k in range(1, (by_wave.agg(F.max("wave")).first()[0] or 0) + 1):
        rows = _land_and_load(spark, by_wave.where(F.col("wave") == k).drop("wave"), landing, silver, table)
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        out = _empty_loaded(spark)
    return out.select("source_id", "run_date", "doc_id", *EVENT_COLUMNS, "area", "insert_dt")


# ---------------------------------------------------------------- analyses

def verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched reply with its parse and verdict."""
    return D.with_verdicts(spread(read_table(spark, root, "feed_documents"), "doc_id"))


def raw_json_scan(spark: SparkSession, root: str) -> DataFrame:
    return D.raw_json_scan(verdicts(spark, root))


def explode_features(spark: SparkSession, root: str) -> DataFrame:
    return D.explode_features(verdicts(spark, root))


def snapshot_header_audit(spark: SparkSession, root: str) -> DataFrame:
    return D.snapshot_header_audit(verdicts(spark, root))


def failed_run_report(spark: SparkSession, root: str) -> DataFrame:
    return D.failed_runs(verdicts(spark, root))


def landed_documents(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """What the day and month landings hold after replaying every reply, or those of one feed."""
    return D.landed(_classified(replies(spark, root, feed), ["doc"]), ["feed", "doc"])


def document_events(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """Event rows of every loadable landed document, with slot and area; of one feed, if given."""
    rows = D.document_event_rows(landed_documents(spark, root, feed), ["source_id", "feed", "run_date"])
    return rows.select("source_id", "feed", "run_date", *EVENT_COLUMNS, "area")


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each landed slot loads; 0 and not loadable when a feature is malformed."""
    docs = landed_documents(spark, root)
    bad = D.has_malformed_feature("doc")
    return docs.select(
        "source_id", "feed", "run_date",
        F.when(bad, F.lit(0)).otherwise(n_features("doc")).cast("bigint").alias("rows"),
        (~bad).alias("loadable"),
    )


def snapshot_event_lag(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows by feed and whole days between event date and run date."""
    rows = document_events(spark, root)
    lag = F.datediff(F.to_date("run_date", "yyyyMMdd"), event_date("time"))
    return (
        rows.groupBy("feed", lag.cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("features"),
             F.count_distinct(F.struct("source_id", "run_date")).alias("slots"))
    )


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Events seen in several landed documents: slots per feed, distinct magnitudes, run span."""
    rows = document_events(spark, root).where(F.col("net").isNotNull() & F.col("code").isNotNull())
    slot = F.struct("source_id", "run_date")
    return rows.groupBy("net", "code").agg(
        F.count_distinct(F.when(F.col("feed") == DAY_FEED, slot)).alias("day_slots"),
        F.count_distinct(F.when(F.col("feed") == MONTH_FEED, slot)).alias("month_slots"),
        F.count_distinct("mag").alias("distinct_mags"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Spans of time that no loadable document of an endpoint covers, where events may be missing."""
    doc = F.col("doc")
    docs = landed_documents(spark, root).where(doc["features"].isNotNull() & ~D.has_malformed_feature("doc"))
    windows = read_table(spark, root, "feed_sources").select("source_id", "window_days")
    return S.coverage_gaps(docs.select("source_id", "fetched_at").join(windows, "source_id"))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Events added, revised or withdrawn from each document of an endpoint to its next."""
    rows = D.document_event_rows(landed_documents(spark, root), ["source_id", "run_date", "fetched_at"]).select(
        "source_id", "run_date", "fetched_at", "net", "code", "updated", "time", "mag", "status")
    # Written once: the snapshots and the events are both taken from these narrow rows.
    return S.snapshot_changes(materialize(rows, "listed_events"), read_table(spark, root, "feed_sources"))
