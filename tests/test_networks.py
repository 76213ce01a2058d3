"""Networks' reports of shared events, and the versions of events over time."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from seismic_lake.operators import networks as N
from seismic_lake.plans import networks, stream_batch
from tests import brute
from tests.compare import _norm, assert_same, duck
from tests.conftest import data_dir

COLUMNS = "report_id long, id string, net string, ids string, time long, updated long, mag float, magType string"


def merged(rows: list[dict]) -> dict:
    """Events by plain graph search: every id reachable over listed ids, as each event's row."""
    near = collections.defaultdict(set)
    for r in rows:
        for other in (r["ids"] or "").split(","):
            if other:
                near[r["id"]].add(other)
                near[other].add(r["id"])
    by_id = collections.defaultdict(list)
    for r in rows:
        by_id[r["id"]].append(r)
    out, seen = {}, set()
    for start in by_id:
        if start in seen:
            continue
        group, todo = set(), [start]
        while todo:
            i = todo.pop()
            if i not in group:
                group.add(i)
                todo += near[i]
        seen |= group
        own = [r for i in group for r in by_id.get(i, [])]
        last = max(own, key=lambda r: (r["updated"] is not None, r["updated"] or 0, r["report_id"]))
        ids = {r["id"] for r in own}
        out[min(ids)] = (len(ids), len({r["net"] for r in own}), *[last[c] for c in ("id", "net", "time", "mag", "magType")])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_reports(spark, folder):
    root = data_dir(folder)
    rows = brute.table(root, "network_reports")
    got = {r.event_id: tuple(r)[1:] for r in networks.merge_network_reports(spark, root).collect()}
    want = merged(rows)
    assert {k: tuple(_norm(x) for x in v) for k, v in got.items()} == {k: tuple(_norm(x) for x in v) for k, v in want.items()}
    assert sum(v[0] for v in got.values()) == len({r["id"] for r in rows})


def test_reports_are_linked_through_ids_without_a_row(spark):
    rows = [(1, "b1", "b", ",gone,", 1, 5, 1.0, "ml"), (2, "a1", "a", ",gone,a1,", 2, None, 2.0, None), (3, "a1", "a", None, 3, 1, 3.0, "mw"),
            (4, "c1", "c", None, 4, 9, None, "ml"), (5, "d1", "d", ",,", 5, 9, 5.0, "ml")]
    got = N.merge_network_reports(spark.createDataFrame(rows, COLUMNS)).orderBy("event_id").collect()
    assert [tuple(r) for r in got] == [
        ("a1", 2, 2, "b1", "b", 1, 1.0, "ml"), ("c1", 1, 1, "c1", "c", 4, None, "ml"), ("d1", 1, 1, "d1", "d", 5, 5.0, "ml")]
    assert N.merge_network_reports(spark.createDataFrame([], COLUMNS)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_magnitude_bias(spark, folder):
    assert_same(networks.network_magnitude_bias(spark, data_dir(folder)), duck(data_dir(folder)), networks.NETWORK_MAGNITUDE_BIAS_SQL)


def test_pairs_count_once_and_only_when_listed(spark):
    rows = [
        (1, "gs1", "gs", ",aa1,aa1,", 1, 1, 4.0, "mw"), (2, "aa1", "aa", ",gs1,", 1, 1, 4.5, "ml"),  # listed from both sides
        (3, "aa2", "aa", ",gs2,", 1, 1, 9.0, "ml"), (4, "aa2", "aa", ",gs1,", 1, 2, 3.5, "ml"),  # only the latest revision counts
        (5, "bb1", "bb", ",aa1,", 1, 1, 5.0, "ml"),  # linked through a third id only
        (6, "cc1", "cc", ",gs1,", 1, 1, None, "ml"), (7, "cc2", "cc", ",gs1,", 1, 1, 5.0, None), (8, "gs2", "gs", None, 1, 1, 1.0, "mw")]
    got = N.network_magnitude_bias(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.net, r.magType): (r.pairs, r.mean_difference) for r in got} == {("aa", "ml"): (2, 0.0), ("cc", None): (1, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_are_the_table_as_it_stood(spark, folder):
    root = data_dir(folder)
    kept = {r.message_id for r in stream_batch.flatten_features(spark, root).select("message_id").collect()}
    rows = {r["message_id"]: (r["id"], r["received_at"], r["properties"]["updated"]) for r in brute.table(root, "quake_features") if r["message_id"] in kept}
    utc = lambda t: t if t is None or t.tzinfo else t.astimezone(dt.timezone.utc)
    aware = lambda t: t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    versions = [(r.id, r.message_id, utc(r.valid_from), utc(r.valid_to)) for r in stream_batch.event_versions(spark, root).collect()]
    times = sorted(aware(r[1]) for r in rows.values())
    for t in [times[0], *times[:: len(times) // 12], times[-1], times[-1] + dt.timedelta(days=1)]:
        want = {}
        for m, (i, at, updated) in rows.items():
            if aware(at) <= t:
                want[i] = max(want.get(i, (False, 0, 0)), (updated is not None, updated or 0, m))
        valid = [(i, m) for i, m, start, end in versions if start <= t and (end is None or end > t)]
        assert len(valid) == len(want) and dict(valid) == {i: best[2] for i, best in want.items()}
