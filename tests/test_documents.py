"""Document and landing jobs against the plain-Python versions in ``tests.brute``."""

from __future__ import annotations

import collections

import pytest

from seismic_lake.plans import ingest
from tests import brute
from tests.compare import _norm
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def rows(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def norm(items) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in items)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_json_scan(spark, folder):
    root = data_dir(folder)
    want = []
    for r in brute.table(root, "feed_documents"):
        if brute.reply_reason(r) is None:
            d = brute.parse(r["body"])
            m = d.get("metadata") or {}
            want.append((r["doc_id"], d.get("type"), brute._int(m.get("generated")), m.get("url"), m.get("title"),
                         brute._int(m.get("status")), m.get("api"), brute._int(m.get("count")),
                         len(brute.features(d))))
    assert rows(ingest.raw_json_scan(spark, root)) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_features(spark, folder):
    root = data_dir(folder)
    want = []
    for r in brute.table(root, "feed_documents"):
        if brute.reply_reason(r) is None:
            for i, f in enumerate(brute.features(brute.parse(r["body"]))):
                g = f.get("geometry")
                c = g.get("coordinates") if g is not None else None
                want.append((r["doc_id"], i, f.get("id"), f.get("properties") is not None, g is not None,
                             len(c) if c is not None else None))
    assert rows(ingest.explode_features(spark, root)) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_failed_run_report(spark, folder):
    root = data_dir(folder)
    want = []
    for r in brute.table(root, "feed_documents"):
        reason = brute.reply_reason(r)
        if reason is None and any(brute.malformed(f) for f in brute.features(brute.parse(r["body"]))):
            reason = "malformed_feature"
        if reason is not None:
            want.append((r["doc_id"], r["source_id"], r["feed"], r["run_date"], reason))
    assert rows(ingest.failed_run_report(spark, root)) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_header_audit(spark, folder):
    root = data_dir(folder)
    want = []
    for r in brute.table(root, "feed_documents"):
        if brute.reply_reason(r) is not None:
            continue
        d = brute.parse(r["body"])
        m = d.get("metadata") or {}
        fs = brute.features(d)
        declared = brute._int(m.get("count"))
        times = [brute._int((f.get("properties") or {}).get("time")) for f in fs]
        times = [t for t in times if t is not None]
        gen = brute._int(m.get("generated"))
        fetched_ms = int(r["fetched_at"].timestamp() * 1000)
        ids = {f.get("id") for f in fs if f.get("id") is not None}
        want.append((r["doc_id"], r["source_id"], r["run_date"], declared, len(fs),
                     None if declared is None else declared == len(fs),
                     None if gen is None else fetched_ms - gen,
                     min(times) if times else None, max(times) if times else None, len(ids)))
    assert rows(ingest.snapshot_header_audit(spark, root)) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_document_events_and_row_counts(spark, folder):
    root = data_dir(folder)
    slots = brute.landed(brute.replies(root))
    events, counts = [], []
    for (source_id, run_date), r in slots.items():
        got = brute.slot_rows(r)
        bad = any(brute.malformed(f) for f in brute.features(brute.parse(r["body"])))
        events += [(source_id, r["feed"], run_date) + x for x in got]
        counts.append((source_id, r["feed"], run_date, 0 if bad else len(got), not bad))
    assert rows(ingest.document_events(spark, root)) == norm(events)
    assert rows(ingest.snapshot_row_counts(spark, root)) == norm(counts)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("feed,job", [("all_day", ingest.land_daily), ("all_month", ingest.land_historical)])
def test_landing(spark, feed, job, folder):
    root = data_dir(folder)
    slots = brute.landed(brute.replies(root, feed))
    want = [(s, r["feed"], d, r["doc_id"], r["fetched_at"], len(brute.features(brute.parse(r["body"]))))
            for (s, d), r in slots.items()]
    assert rows(job(spark, root)) == norm(want)


def _without_insert_dt(df, key_cols):
    out = collections.Counter()
    stamps = collections.defaultdict(set)
    for r in df.collect():
        d = r.asDict()
        stamps[tuple(d[k] for k in key_cols)].add(d.pop("insert_dt"))
        out[tuple(_norm(x) for x in d.values())] += 1
    assert all(len(v) == 1 for v in stamps.values()), "one load time per slot"
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_daily(spark, folder):
    root = data_dir(folder)
    want = []
    for (s, d), r in brute.landed(brute.replies(root, "all_day")).items():
        want += [(s, d) + x for x in brute.slot_rows(r)]
    got = _without_insert_dt(ingest.load_daily(spark, root), ["source_id", "run_date"])
    assert got == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_historical(spark, folder):
    root = data_dir(folder)
    best = {}
    for (s, d), r in brute.landed(brute.replies(root, "all_month")).items():
        doc = brute.parse(r["body"])
        if any(brute.malformed(f) for f in brute.features(doc)):
            continue
        if s not in best or d > best[s][0]:
            best[s] = (d, r)
    want = []
    for s, (d, r) in best.items():
        want += [(s, d) + x for x in brute.slot_rows(r)]
    got = ingest.load_historical(spark, root)
    assert len({r.insert_dt for r in got.select("insert_dt").collect()}) <= 1
    assert _without_insert_dt(got, []) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_run(spark, folder):
    root = data_dir(folder)
    want = []
    for r in sorted(brute.replies(root, "all_day"), key=lambda r: (r["fetched_at"], r["doc_id"])):
        if brute.reply_reason(r) is None:
            want += [(r["source_id"], r["run_date"], r["doc_id"]) + x for x in brute.slot_rows(r)]
    got = _without_insert_dt(ingest.daily_run(spark, root), ["doc_id"])
    assert got == norm(want)


def _document_rows(root):
    out = []
    for (source_id, run_date), r in brute.landed(brute.replies(root)).items():
        for x in brute.slot_rows(r):
            out.append((source_id, r["feed"], run_date, x))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_event_lag(spark, folder):
    import datetime as dt

    root = data_dir(folder)
    groups = collections.defaultdict(lambda: [0, set()])
    time_col = brute.PROPS.index("time")
    for source_id, feed, run_date, x in _document_rows(root):
        t = x[time_col]
        run = dt.datetime.strptime(run_date, "%Y%m%d").date()
        lag = None if t is None else (run - dt.date.fromisoformat(t[:10])).days
        g = groups[(feed, lag)]
        g[0] += 1
        g[1].add((source_id, run_date))
    want = [(feed, lag, n, len(slots)) for (feed, lag), (n, slots) in groups.items()]
    assert rows(ingest.snapshot_event_lag(spark, root)) == norm(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_overlap(spark, folder):
    root = data_dir(folder)
    net_col, code_col, mag_col = (brute.PROPS.index(c) for c in ("net", "code", "mag"))
    ev = collections.defaultdict(lambda: {"all_day": set(), "all_month": set(), "mags": set(), "runs": []})
    for source_id, feed, run_date, x in _document_rows(root):
        if x[net_col] is None or x[code_col] is None:
            continue
        e = ev[(x[net_col], x[code_col])]
        e[feed].add((source_id, run_date))
        if x[mag_col] is not None:
            e["mags"].add(x[mag_col])
        e["runs"].append(run_date)
    want = [(net, code, len(e["all_day"]), len(e["all_month"]), len(e["mags"]), min(e["runs"]), max(e["runs"]))
            for (net, code), e in ev.items()]
    assert rows(ingest.feed_overlap(spark, root)) == norm(want)
