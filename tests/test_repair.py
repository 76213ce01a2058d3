"""Repairs of the daily event table from month documents."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from seismic_lake.plans import ingest, repair
from seismic_lake.schemas import LOADED_SCHEMA
from seismic_lake.sources import landing as L
from tests import brute
from tests.conftest import data_dir

AT = dt.datetime(2026, 4, 1, 12)


def rows(spark, data):
    """Made-up event rows: (source_id, run_date, net, code, updated, mag)."""
    names = ("source_id", "run_date", "net", "code", "updated", "mag")
    full = [{f.name: None for f in LOADED_SCHEMA.fields} | dict(zip(names, d)) for d in data]
    return spark.createDataFrame([tuple(r.values()) for r in full], LOADED_SCHEMA)


DAILY = [(1, "20260101", "xx", "1", "b", 1.0), (1, "20260101", "xx", "1", "a", 1.5), (1, "20260102", "xx", "2", None, 2.0), (1, "20260102", None, "3", "a", 3.0)]
MONTH = [(2, "20260105", "xx", "1", "c", 1.1), (2, "20260112", "xx", "1", "c", 1.2), (2, "20260105", "xx", "2", None, 2.1),
         (2, "20260105", "xx", "4", "a", 4.0), (2, "20260112", "xx", "4", None, 4.1), (2, "20260105", None, "5", "a", 5.0), (2, "20260105", "xx", None, "a", 6.0)]


def _held(spark, table):
    return sorted((str(r.net), str(r.code), round(r.mag, 1)) for r in L.read_events(spark, table).collect())


def test_missed_events_are_appended_once(spark):
    table = tempfile.mkdtemp(prefix="repair-") + "/events"
    L.append_events(rows(spark, DAILY), table)
    before = _held(spark, table)
    added = repair.append_missed_events(spark, rows(spark, MONTH), table, AT).collect()
    assert [(r.code, round(r.mag, 1), r.insert_dt) for r in added] == [("4", 4.0, AT)]
    assert _held(spark, table) == sorted([*before, ("xx", "4", 4.0)])
    assert repair.append_missed_events(spark, rows(spark, MONTH), table, AT).count() == 0
    assert len(_held(spark, table)) == 5


def test_outdated_events_are_replaced_once(spark):
    table = tempfile.mkdtemp(prefix="repair-") + "/events"
    L.append_events(rows(spark, DAILY), table)
    new = repair.replace_outdated_events(spark, rows(spark, MONTH), table, AT).collect()
    assert [(r.code, r.run_date, round(r.mag, 1), r.replaced) for r in new] == [("1", "20260112", 1.2, 2)]
    assert _held(spark, table) == [("None", "3", 3.0), ("xx", "1", 1.2), ("xx", "2", 2.0)]
    assert repair.replace_outdated_events(spark, rows(spark, MONTH), table, AT).count() == 0
    assert len(_held(spark, table)) == 3


def _events(root, feed):
    """(net, code) to the (updated, run_date, source_id) of every row in the landed documents of ``feed``."""
    net, code, updated = (brute.PROPS.index(c) for c in ("net", "code", "updated"))
    out = {}
    for (source, day), reply in brute.landed(brute.replies(root, feed)).items():
        for row in brute.slot_rows(reply):
            if row[net] is not None and row[code] is not None:
                out.setdefault((row[net], row[code]), []).append((row[updated] or "", day, source))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_of_whole_tables(spark, folder):
    root = data_dir(folder)
    daily, month = _events(root, "all_day"), _events(root, "all_month")
    newest = lambda rows: {(r.net, r.code): (r.updated or "", r.run_date, r.source_id) for r in rows}
    missed = repair.backfill_missed_events(spark, root).collect()
    assert newest(missed) == {k: max(v) for k, v in month.items() if k not in daily} and len(missed) == len(newest(missed))
    replaced = repair.refresh_event_table(spark, root).collect()
    assert newest(replaced) == {k: max(v) for k, v in month.items() if k in daily and max(v)[0] > max(daily[k])[0]}
    assert all(r.replaced == len(daily[(r.net, r.code)]) for r in replaced)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_scheduled_runs(spark, folder):
    root = data_dir(folder)
    days = sorted({r["run_date"] for r in brute.replies(root, "all_day")})[-2:]
    want = sorted((s, d, str(x[brute.PROPS.index("code")])) for (s, d), r in brute.landed(brute.replies(root, "all_day")).items()
                  if d in days for x in brute.slot_rows(r))
    got = ingest.run_one_day(spark, root).collect()
    assert sorted((r.source_id, r.run_date, str(r.code)) for r in got) == want
    assert len({r.insert_dt for r in got}) == len({d for _, d, _ in want})
