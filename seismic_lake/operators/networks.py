"""Reports of one event by several networks, linked through the ids they list.

Each network reports an event under its own id, in one or more revisions, and
names the ids it knows of in ``ids``, a comma-wrapped list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismic_lake.operators.graph import connected_components


def listed_ids(ids: Column) -> Column:
    """The distinct entries of a comma-wrapped list, exactly as written; none for a null list."""
    return F.array_distinct(F.filter(F.split(ids, ",", -1), lambda i: i != ""))


def _latest(*fields: str) -> Column:
    """The values of ``fields`` in the latest row: greatest ``updated`` (null lowest), then ``report_id``."""
    return F.max(F.struct("updated", "report_id", *fields)).alias("latest")


def merge_network_reports(reports: DataFrame) -> DataFrame:
    """One row per event: every report that is linked to another, directly or through further ids, in one entry.

    Listing links both ways, all revisions count, and ids without a row of
    their own still connect the reports that list them.  ``event_id`` is the
    least id that has a row.
    """
    by_id = reports.groupBy("id", "net").agg(_latest("time", "mag", "magType"))
    links = reports.select(F.col("id").alias("u"), F.explode(listed_ids(F.col("ids"))).alias("v"))
    members = connected_components(links).withColumnRenamed("node", "id")
    grouped = by_id.join(members, "id", "left").withColumn("component", F.coalesce("component", "id"))
    events = grouped.groupBy("component").agg(
        F.min("id").alias("event_id"), F.count_distinct("id").alias("reports"), F.count_distinct("net").alias("networks"),
        F.max(F.struct("latest.updated", "latest.report_id", "id", "net", "latest.time", "latest.mag", "latest.magType")).alias("last"))
    return events.select("event_id", "reports", "networks", "last.id", "last.net", "last.time", "last.mag", "last.magType")


def network_magnitude_bias(reports: DataFrame, reference: str = "gs") -> DataFrame:
    """Per network and magnitude type, how far its magnitudes lie above those of the ``reference`` network.

    Compares the latest revisions of two reports if either lists the other.
    Each pair counts once, also when both list each other.
    """
    latest = reports.groupBy("id").agg(_latest("net", "ids", "mag", "magType")).select("id", "latest.*")
    side = lambda rows, name: rows.select(*[F.col(c).alias(f"{name}_{c}") for c in ("id", "net", "mag", "magType")],
                                          listed_ids(F.col("ids")).alias(f"{name}_ids"))
    ours = side(latest.where((F.col("net") != reference) & F.col("mag").isNotNull()), "a")
    theirs = side(latest.where((F.col("net") == reference) & F.col("mag").isNotNull()), "b")
    columns = ["a_id", "b_id", "a_net", "a_magType", "a_mag", "b_mag"]
    listing = ours.withColumn("b_id", F.explode("a_ids")).join(theirs, "b_id").select(*columns)
    listed = theirs.withColumn("a_id", F.explode("b_ids")).join(ours, "a_id").select(*columns)
    pairs = listing.unionByName(listed).dropDuplicates(["a_id", "b_id"])
    return pairs.groupBy(F.col("a_net").alias("net"), F.col("a_magType").alias("magType")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.col("a_mag").cast("double") - F.col("b_mag").cast("double")).alias("mean_difference"))
