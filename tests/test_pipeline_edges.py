"""Landing and loading on small made-up replies: layouts, bad input and reruns."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from seismic_lake.operators import documents as D
from seismic_lake.plans import ingest
from seismic_lake.schemas import FEED_DOCUMENT_SCHEMA
from seismic_lake.sources import landing as L


def feature(code, mag=1.5, coords=(10, 20.5, 3.0), props=True, geometry=True, place="3 km N of Vell, Brask"):
    # A made-up feed feature.
    f = {"type": "Feature", "id": f"xx{code}"}
    if props:
        f["properties"] = {"mag": mag, "place": place, "time": 1767225600000, "updated": 1767225660000,
                           "net": "xx", "code": str(code), "type": "earthquake", "sig": 10, "extra": [1, 2]}
    if geometry:
        f["geometry"] = {"type": "Point", "coordinates": list(coords)}
    return f


def document(features, pretty=False, drop_features=False):
    # A made-up feed document around the given features.
    doc = {"type": "FeatureCollection", "metadata": {"generated": 1767225600000, "count": 99}}
    if not drop_features:
        doc["features"] = features
    return json.dumps(doc, indent=4 if pretty else None)


def replies(spark, bodies, status=200, run_date="20260102", start=0):
    # Made-up fetched replies of one day-feed endpoint.
    t0 = dt.datetime(2026, 1, 2, 5, 0)
    rows = [(start + i, 1, "all_day", run_date, t0 + dt.timedelta(minutes=start + i), status, "application/json", b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_DOCUMENT_SCHEMA)


def verdicts(spark, bodies, **kw):
    return {r.doc_id: r.reason for r in D.with_verdicts(replies(spark, bodies, **kw)).collect()}


def test_reasons(spark):
    good = document([feature(1)])
    bodies = [good, good[:-5], "upstream timeout", "", "  \n", document([feature(2, geometry=False)]),
              document([feature(3, coords=(1, 2))]), document([feature(4, mag="abc")]),
              document([feature(5, props=False)]), good + " trailing", "[" + good + "]", "null",
              good.replace("1.5", "NaN"), document([feature(6, mag="")]), document([], drop_features=True)]
    got = verdicts(spark, bodies)
    assert got == {0: None, 1: "invalid_json", 2: "invalid_json", 3: "empty_body", 4: "empty_body",
                   5: "malformed_feature", 6: "malformed_feature", 7: "malformed_feature",
                   8: "malformed_feature", 9: "invalid_json", 10: "invalid_json", 11: "invalid_json",
                   12: "malformed_feature", 13: "malformed_feature", 14: None}
    assert verdicts(spark, [good], status=503) == {0: "http_status"}


def _rows(spark, bodies):
    v = D.with_verdicts(replies(spark, bodies))
    return D.document_event_rows(v, ["doc_id"]).drop("doc_id").collect()


def test_layouts_and_loose_numbers_convert_alike(spark):
    a = _rows(spark, [document([feature(1, mag=2.5)], pretty=True)])
    b = _rows(spark, [document([feature(1, mag="2.5")])])
    c = _rows(spark, [document([feature(1, mag=2.5)]).replace("Vell", "\\u0056ell")])
    assert a == b == c and len(a) == 1
    row = a[0]
    assert row.mag == 2.5 and tuple(row.geometry) == (10.0, 20.5, 3.0) and row.area == " Vell, Brask"
    assert row.sig == 10 and row.tz is None
    assert row.time == "2026-01-01 00:00:00" and row.updated == "2026-01-01 00:01:00"


def test_empty_features_give_no_rows(spark):
    bodies = [document([]), document([], drop_features=True), document(None)]
    assert _rows(spark, bodies) == []
    assert verdicts(spark, bodies) == {0: None, 1: None, 2: None}


def test_repeated_feature_gives_two_rows(spark):
    assert len(_rows(spark, [document([feature(1), feature(1)])])) == 2


@pytest.fixture()
def zone():
    base = tempfile.mkdtemp(prefix="zone-")
    return f"{base}/landing", f"{base}/silver", f"{base}/table"


def _table(spark, path):
    return L.read_events(spark, path).count()


def test_reruns(spark, zone):
    landing, silver, table = zone
    slot = spark.createDataFrame([("all_day", 1, "20260102")], "feed string, source_id long, run_date string")
    ingest.land(spark, replies(spark, [document([feature(1), feature(2)])]), landing)
    ingest.load_slots(spark, landing, silver, table, slot)
    ingest.land(spark, replies(spark, [document([feature(1), feature(2)])], start=5), landing)
    ingest.load_slots(spark, landing, silver, table, slot)
    assert L.read_landing(spark, landing).count() == 1
    assert L.read_silver(spark, silver).count() == 2
    assert _table(spark, table) == 4

    # A reply that cannot land raises and leaves the landing as it was.
    with pytest.raises(ingest.RunFailed):
        ingest.land_run(spark, replies(spark, ["upstream timeout"], start=9), landing)
    assert [r.doc_id for r in L.read_landing(spark, landing).collect()] == [5]

    # A document with a malformed feature lands, but loads nothing and keeps silver.
    ingest.land(spark, replies(spark, [document([feature(3, mag="abc")])], start=10), landing)
    out = ingest.load_slots(spark, landing, silver, table, slot)
    assert out.count() == 0 and L.read_silver(spark, silver).count() == 2 and _table(spark, table) == 4

    # An empty document empties the slot's silver partition and appends nothing.
    ingest.land(spark, replies(spark, [document([])], start=11), landing)
    ingest.load_slots(spark, landing, silver, table, slot)
    assert L.read_silver(spark, silver).count() == 0 and _table(spark, table) == 4
    # No reader sees a row there, and a later document fills the partition again.
    assert spark.read.parquet(f"{silver}/feed=all_day").count() == 0
    ingest.land(spark, replies(spark, [document([feature(1)])], start=12), landing)
    ingest.load_slots(spark, landing, silver, table, slot)
    assert spark.read.parquet(silver).count() == 1 and _table(spark, table) == 5


def test_daily_runs_grow_one_table(spark, zone):
    landing, silver, table = zone
    fetched = (replies(spark, [document([feature(1), feature(2)])], run_date="20260102")
               .union(replies(spark, [document([feature(3)])], run_date="20260103", start=1))
               .union(replies(spark, ["upstream timeout"], run_date="20260104", start=2)))
    for day, n, total in ((2, 2, 2), (3, 1, 3), (4, 0, 3), (3, 1, 4)):
        loaded_at = dt.datetime(2026, 1, day, 6)
        out = ingest.run_day(spark, fetched, f"2026010{day}", loaded_at, *zone).collect()
        assert len(out) == n and {r.insert_dt for r in out} <= {loaded_at}
        assert _table(spark, table) == total
    assert [r.doc_id for r in spark.read.parquet(f"{landing}/failed_replies").collect()] == [2]
    assert sorted(r.rows for r in spark.read.parquet(f"{landing}/loads").collect()) == [1, 1, 2]


def test_documents_are_not_aggregated_and_landed_text_is_parsed_once(spark, zone):
    fetched = replies(spark, [document([feature(1)])] * 3)
    landed = D.landed(ingest._classified(fetched, ["doc"]), ["feed", "doc"])
    plan = landed._jdf.queryExecution().optimizedPlan().toString()
    assert all("doc#" not in line for line in plan.splitlines() if "Aggregate" in line)
    assert landed.count() == 1


def test_a_run_reads_only_its_own_run_date(spark, zone):
    landing, silver, table = zone
    for day in (1, 2, 3):
        ingest.land(spark, replies(spark, [document([feature(day)])], run_date=f"2026010{day}", start=day), landing)
    slot = spark.createDataFrame([("all_day", 1, "20260102")], "feed string, source_id long, run_date string")
    docs = L.read_landing(spark, landing, slot)
    assert [r.doc_id for r in docs.collect()] == [2]
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan and "= 20260102)" in plan


def test_other_run_dates_untouched(spark, zone):
    landing, silver, table = zone
    ingest.land(spark, replies(spark, [document([feature(1)])], run_date="20260101"), landing)
    ingest.land(spark, replies(spark, [document([feature(2)])], run_date="20260102", start=3), landing)
    ingest.land(spark, replies(spark, [document([feature(4), feature(5)])], run_date="20260102", start=6), landing)
    got = {(r.run_date, r.doc_id) for r in L.read_landing(spark, landing).collect()}
    assert got == {("20260101", 0), ("20260102", 6)}
    landed = L.read_landing(spark, landing).where(F.col("run_date") == "20260102").first()
    assert "\n" not in landed.body and json.loads(landed.body)["features"][1]["id"] == "xx5"


def test_endpoints_share_the_landing_folder_of_a_run_date(spark, zone):
    landing = zone[0]
    day = replies(spark, [document([feature(1)])])
    fetched = day
    for k in range(1, 5):
        fetched = fetched.union(day.withColumn("source_id", F.lit(k + 1).cast("long")).withColumn("doc_id", F.lit(k).cast("long")))
    ingest.land(spark, fetched, landing)
    ingest.land(spark, replies(spark, [document([feature(2), feature(3)])], start=9), landing)
    got = L.read_landing(spark, landing)
    assert sorted((r.source_id, r.doc_id) for r in got.collect()) == [(1, 9), (2, 1), (3, 2), (4, 3), (5, 4)]
    # One file for the run date, however many endpoints it has.
    assert len(got.inputFiles()) == 1


def test_catalog_table_append_and_replace(spark):
    from seismic_lake.sources.tables import scan
    from seismic_lake.schemas import TABLE_SCHEMA

    location = tempfile.mkdtemp(prefix="events-table-")
    name = "events_catalog_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")
    row = {f.name: None for f in TABLE_SCHEMA.fields}
    row.update(place="3 km N of Vell", mag=1.0, insert_dt=dt.datetime(2026, 1, 1))
    rows = spark.createDataFrame([tuple(row.values())] * 3, TABLE_SCHEMA)
    L.append_events(rows, name)
    L.append_events(rows, name)
    assert scan(spark, name).count() == 6
    L.replace_events(rows.limit(1), name)
    assert scan(spark, name).count() == 1
    # The former version stays readable where it was.
    assert scan(spark, location, "parquet").count() == 6
    L.append_events(rows, name)
    assert scan(spark, name).count() == 4
    spark.sql(f"DROP TABLE {name}")


def test_failed_replacement_keeps_the_table(spark):
    from pyspark.errors import PySparkException
    from seismic_lake.schemas import TABLE_SCHEMA

    table = tempfile.mkdtemp(prefix="events-") + "/table"
    row = {f.name: None for f in TABLE_SCHEMA.fields} | {"place": "3 km N of Vell", "sig": 1}
    rows = spark.createDataFrame([tuple((row | {"sig": i}).values()) for i in range(40)], TABLE_SCHEMA).repartition(4, "sig")
    L.replace_events(rows.where("sig < 3"), table)
    # One row fails while the others are being written.
    broken = rows.withColumn("place", F.when(F.col("sig") == 39, F.raise_error(F.lit("unreadable row")).cast("string")).otherwise(F.col("place")))
    with pytest.raises(PySparkException):
        L.replace_events(broken, table)
    assert sorted(r.sig for r in L.read_events(spark, table).collect()) == [0, 1, 2]
    # A driver that dies before the last file of a version leaves the table as it was, and appends go there.
    rows.where("sig = 9").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=7")
    assert sorted(r.sig for r in L.read_events(spark, table).collect()) == [0, 1, 2]
    L.append_events(rows.where("sig = 5"), table)
    assert sorted(r.sig for r in L.read_events(spark, table).collect()) == [0, 1, 2, 5]
    L.replace_events(rows.where("sig > 37"), table)
    assert sorted(r.sig for r in L.read_events(spark, table).collect()) == [38, 39]


def test_latest_revision_reads_only_the_columns_asked_for(spark, sf001):
    from seismic_lake.plans import analytics

    plan = analytics.magnitude_of_completeness(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "place" not in plan and "geometry" not in plan


def test_full_load_latest_loadable_slot(spark):
    base = tempfile.mkdtemp(prefix="full-")
    # Endpoint 1: a good week, then a malformed week (skipped).  Endpoint 2: a
    # good week, then an empty week, which is the latest loadable and wins.
    t0 = dt.datetime(2026, 1, 5, 5, 0)
    rows = [
        (0, 1, "all_month", "20260105", t0, 200, "application/json", document([feature(1), feature(2)])),
        (1, 1, "all_month", "20260112", t0 + dt.timedelta(days=7), 200, "application/json",
         document([feature(3, mag="abc")])),
        (2, 2, "all_month", "20260105", t0, 200, "application/json", document([feature(4)])),
        (3, 2, "all_month", "20260112", t0 + dt.timedelta(days=7), 200, "application/json", document([])),
        (4, 2, "all_month", "20260119", t0 + dt.timedelta(days=14), 503, "text/html", "<html>down</html>"),
    ]
    fetched = spark.createDataFrame(rows, FEED_DOCUMENT_SCHEMA)
    out = ingest.full_load(spark, fetched, base)
    got = sorted((r.source_id, r.run_date, r.code) for r in out.collect())
    assert got == [(1, "20260105", "1"), (1, "20260105", "2")]
    assert L.read_events(spark, f"{base}/table").count() == 2
    assert len({r.insert_dt for r in out.collect()}) == 1
