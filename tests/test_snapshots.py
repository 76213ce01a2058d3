"""Gaps between documents, changes from snapshot to snapshot, and restated daily reports, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from seismic_lake.operators import messages as M
from seismic_lake.operators import snapshots as S
from seismic_lake.plans import ingest, stream_batch
from tests import brute
from tests.compare import _norm
from tests.conftest import data_dir

UTC = dt.timezone.utc
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def aware(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=UTC)


def utc(t):
    """A collected timestamp, which comes in this machine's zone."""
    return t if t is None else t.astimezone(UTC)


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def windows(root):
    return {s["source_id"]: dt.timedelta(days=s["window_days"]) for s in brute.table(root, "feed_sources")}


@FOLDERS
def test_coverage_gaps(spark, folder):
    root = data_dir(folder)
    spans = collections.defaultdict(list)
    for (source, _), r in brute.landed(brute.replies(root)).items():
        doc = brute.parse(r["body"])
        if doc.get("features") is not None and not any(brute.malformed(f) for f in doc["features"]):
            end = aware(r["fetched_at"])
            spans[source].append((end - windows(root)[source], end))
    want = set()
    for source, own in spans.items():
        for _, end in own:
            later = [a for a, b in own if b > end]
            if later and min(later) > end:
                want.add((source, end, min(later)))
    got = [(r.source_id, utc(r.gap_start), utc(r.gap_end)) for r in ingest.coverage_gaps(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_windows_that_touch_leave_no_gap_and_days_have_24_hours(spark):
    # The clocks of the session's zone change on 8 March.
    rows = [(1, at("2026-03-08"), 1), (1, at("2026-03-09"), 1), (1, at("2026-03-11 00:00:01"), 1), (1, at("2026-03-05"), 0), (2, at("2026-03-20"), 1), (1, None, 1)]
    docs = spark.createDataFrame(rows, "source_id long, fetched_at timestamp, window_days int")
    assert [(r.source_id, utc(r.gap_start), utc(r.gap_end)) for r in S.coverage_gaps(docs).collect()] == [(1, at("2026-03-09"), at("2026-03-10 00:00:01"))]
    assert S.coverage_gaps(docs.where("false")).collect() == []


@FOLDERS
def test_snapshot_changes(spark, folder):
    root = data_dir(folder)
    place = {name: brute.PROPS.index(name) for name in ("net", "code", "updated", "time", "mag", "status")}
    slots = collections.defaultdict(dict)
    for (source, day), r in brute.landed(brute.replies(root)).items():
        rows = brute.slot_rows(r)
        if rows:
            events = collections.defaultdict(list)
            for x in rows:
                net, code, *values = (x[i] for i in place.values())
                if net is not None and code is not None:
                    events[net, code].append(tuple(values))
            slots[source][day] = aware(r["fetched_at"]), events
    got = {(r.source_id, r.run_date, r.net, r.code): _norm(tuple(r)[4:]) for r in ingest.snapshot_changes(spark, root).collect()}
    want, free = {}, set()
    for source, days in slots.items():
        order = sorted(days)
        for before, day in zip(order, order[1:]):
            (_, old), (fetched, new) = days[before], days[day]
            for key in old.keys() | new.keys():
                last = lambda side: sorted(set(side.get(key, [])), key=lambda v: (v[0] is not None, v[0] or ""))
                o, n = last(old), last(new)
                if any(len(v) > 1 and v[-1][0] == v[-2][0] for v in (o, n)):
                    free.add((source, day, *key))  # equally new rows that differ: either may count
                    continue
                o, n = o[-1] if o else None, n[-1] if n else None
                if o is None:
                    change = "added"
                elif n is None:
                    change = "withdrawn" if o[1] and at(o[1]) > fetched - windows(root)[source] else None
                else:
                    change = "revised" if (o[0], *o[2:]) != (n[0], *n[2:]) else None
                if change:
                    o, n = o or (None,) * 4, n or (None,) * 4
                    want[source, day, *key] = _norm((change, o[2], n[2], o[3], n[3]))
    assert want and {k: v for k, v in got.items() if k not in free} == want


@FOLDERS
def test_restated_reports(spark, folder):
    root = data_dir(folder)
    days = collections.defaultdict(lambda: ([], []))
    for r in stream_batch.event_versions(spark, root).collect():
        if r.time is None or r.status == "deleted":
            continue
        midnight = at(r.time[:10]) + dt.timedelta(days=1)
        if utc(r.valid_from) <= midnight and (r.valid_to is None or utc(r.valid_to) > midnight):
            days[r.time[:10]][0].append(r.mag)
        if r.valid_to is None:
            days[r.time[:10]][1].append(r.mag)
    want = {}
    for day, reports in days.items():
        if any(reports):
            known = [[m for m in report if m is not None] for report in reports]
            want[day] = _norm((*map(len, reports), *[sum(k) / len(k) if k else None for k in known], *[max(k, default=None) for k in known]))
    got = {str(r.event_date): _norm(tuple(r)[1:]) for r in stream_batch.daily_report_restatements(spark, root).collect()}
    assert got == want


def test_reports_see_what_was_valid_at_midnight(spark):
    rows = [("2026-03-07 23:00:00", "automatic", 4.0, at("2026-03-07 23:05"), at("2026-03-08")), ("2026-03-07 23:00:00", None, 4.5, at("2026-03-08"), None),
            ("2026-03-07 10:00:00", "automatic", 6.0, at("2026-03-07 11:00"), at("2026-03-09")), ("2026-03-07 10:00:00", "deleted", 6.0, at("2026-03-09"), None),
            ("2026-03-08 01:00:00", "reviewed", None, at("2026-03-10"), None), (None, "reviewed", 1.0, at("2026-03-10"), None)]
    versions = spark.createDataFrame(rows, "time string, status string, mag float, valid_from timestamp, valid_to timestamp")
    got = {str(r.event_date): tuple(r)[1:] for r in M.daily_report_restatements(versions).collect()}
    assert got == {"2026-03-07": (2, 1, 5.25, 4.5, 6.0, 4.5), "2026-03-08": (0, 1, None, None, None, None)}
