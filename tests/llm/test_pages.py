"""URL rules, link-graph scores and archives."""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import functions as F

from seismic_lake.llm import warc
from seismic_lake.llm.hosts import host_links, host_scores, judge_pages, url_host

SCHEMA = "page_id long, url string, html string, verdict string, rule string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    cases = {
        "https://a.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net": ("net", "", None, "allow"),
        "http://a.org/fr/?q": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.org#/fr/": ("a.org", "", None, "allow"),
        "no host": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http:///p://b": ("", "/p://b", None, "allow"),
        "a\nb://ÄB.net/": ("Äb.net", "/", "net/", "block"),
    }
    rows = [(i, url, None) for i, url in enumerate(cases)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages(spark, rows), rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_pages(pages(spark, []), rules).collect() == []


def test_distrust_flows_against_links(spark):
    link = lambda *hosts: " ".join(f'<a href="http://{h}/x">' for h in hosts)
    rows = [(1, "http://good.ok/", link("a.x")), (2, "http://a.x/", link("B.x")), (3, "http://b.x/", ""),
            (4, "http://c.x/", link("bad.no")), (5, "http://bad.no/", link("b.x")), (6, "http://d.x/", "<a href='/local'>")]
    got = judge_pages(pages(spark, rows), [("ok", "/", "allow"), ("no", "/", "block")])
    assert {r.host: r.verdict for r in got.collect()} == {
        "good.ok": "allow", "a.x": "allow", "b.x": "allow", "c.x": "block", "bad.no": "block", "d.x": "allow"}


def test_scores_match_a_plain_walk(spark):
    edges = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 3, ("d", "c"): 1}
    links = spark.createDataFrame([(*k, v) for k, v in edges.items()], "source string, target string, links long")
    seeds = spark.createDataFrame([("a", "trust"), ("d", "trust"), ("c", "distrust")], "host string, kind string")
    got = {r.host: (r.trust, r.distrust) for r in host_scores(links, seeds, tolerance=0.05).collect()}

    def walk(start, moves):
        score = dict(start)
        for _ in range(200):
            after = {h: 0.15 * s for h, s in start.items()}
            for (u, v), n in moves.items():
                after[v] = after.get(v, 0) + 0.85 * score.get(u, 0) * n / sum(m for (w, _), m in moves.items() if w == u)
            score = after
        return score

    trust, distrust = walk({"a": 0.5, "d": 0.5}, edges), walk({"c": 1.0}, {(v, u): n for (u, v), n in edges.items()})
    for host, (t, d) in got.items():
        # What is not yet spread is less than the last change over all rounds to come.
        assert abs(t - trust.get(host, 0)) < 0.05 / 0.15 and abs(d - distrust.get(host, 0)) < 0.05 / 0.15
    assert got.keys() == trust.keys() | distrust.keys()


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(15)], "source string, target string, links long")
    seeds = spark.createDataFrame([("h15", "distrust")], "host string, kind string")
    got = {r.host: r.distrust for r in host_scores(links, seeds).collect()}
    assert all(abs(got[f"h{15 - i}"] - 0.15 * 0.85 ** i) < 1e-9 for i in range(16))


def test_links_are_counted_between_hosts(spark):
    html = '<a href="//X.org/1"><a HREF = https://x.org?q><a href="http://me.org/"><a href="/y">'
    page = pages(spark, [(1, "http://me.org/", html)]).withColumn("host", url_host(F.col("url")))
    assert [tuple(r) for r in host_links(page).collect()] == [("me.org", "x.org", 2)]


def test_archives_round_trip(spark):
    # Content that looks like the start of another record must not be taken for one.
    tricky = "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 50
    rows = [(1, "http://a/\r\nx: y%", "same"), (2, None, "same"), (3, "http://b/ü", "ß" * 300_000), (4, "u", None), (5, "u", ""),
            (6, "", tricky), *((100 + i, f"http://c/{i}", f"page {i}" * (i % 50)) for i in range(300))]
    archives = warc.write_archives(pages(spark, rows).repartition(3))
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    holders = {}
    for page_id, _, html in rows:
        holders[html or ""] = max(page_id, holders.get(html or "", 0))
    assert len(got) == len(rows)
    for page_id, url, html in rows:
        payload, r, holder = (html or "").encode(), got[page_id], holders[html or ""]
        assert (r.url, r.payload_bytes) == (url, len(payload))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if holder == page_id else ("revisit", holder))
        assert r.payload == (payload if holder == page_id else None)


def test_several_archives_are_read_by_several_tasks(spark, tmp_path):
    archives = []
    for i in range(12):
        record = warc._record(i, "http://a/", b"x" * 50, None)
        archives.append((warc.write_file(str(tmp_path), ".warc.gz", [record]), len(record)))
    read = warc.read_archives(spark.createDataFrame(archives, "path string, size long"))
    assert read.select(F.spark_partition_id()).distinct().count() > 3 and read.count() == 12


def test_each_record_has_one_owner(monkeypatch, tmp_path):
    records = [warc._record(i, "http://a/", bytes([65 + i % 20]) * (i * 37 % 900), None) for i in range(60)]
    path = warc.write_file(str(tmp_path), ".warc.gz", records)
    size = sum(map(len, records))
    monkeypatch.setattr(warc, "_RANGE_BYTES", 97)
    parts = pa.RecordBatch.from_pylist([{"path": path, "size": size, "first": at} for at in range(0, size, 97)])
    assert [i for b in warc._read(iter([parts])) for i in b["page_id"].to_pylist()] == list(range(60))
