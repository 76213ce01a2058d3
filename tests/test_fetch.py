"""Fetching endpoints on executors, offline: file URLs and an injected fetcher."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from seismic_lake.plans import ingest


def _sources(spark, urls):
    return spark.createDataFrame([(i + 1, "all_day", u) for i, u in enumerate(urls)],
                                 "source_id bigint, feed string, url string")


def test_fetched_text_is_unchanged_and_failures_keep_their_rows(spark):
    folder = Path(tempfile.mkdtemp(prefix="pages-"))
    # Made-up replies: a document with odd white space, two objects, an empty file.
    texts = {1: ' {"mag": NaN,\r\n "place": "\u00c6rlund"}\n\n', 2: "{}{}", 3: ""}
    for i, text in texts.items():
        (folder / f"{i}.json").write_bytes(text.encode())
    rows = [(i, 7, (folder / f"{i}.json").as_uri()) for i in (*texts, 4)] + [(5, 7, None), (6, 7, "no address"), (6, 7, "no address")]
    got = ingest.fetch_feeds(spark.createDataFrame(rows, "doc_id long, source_id long, url string"))
    assert got.columns == ["doc_id", "source_id", "outcome", "body"]
    assert sorted((r.doc_id, r.outcome, r.body or "") for r in got.collect()) == [
        (1, "ok", texts[1]), (2, "not_json", "{}{}"), (3, "not_json", ""), (4, "failed", ""), (5, "failed", ""), (6, "failed", ""), (6, "failed", "")]


def test_any_status_but_200_fails(spark):
    # Made-up replies keyed by URL.
    replies = {"web://moved": (301, "text/html", "{}"), "web://none": (204, "", ""), "web://good": (200, "", "{}")}
    addresses = spark.createDataFrame([(u,) for u in replies], "url string").withColumn("name", F.col("url"))
    got = ingest.fetch_feeds(addresses, lambda url: replies[url]).collect()
    assert {(r.name, r.outcome, r.body) for r in got} == {("web://moved", "failed", None), ("web://none", "failed", None), ("web://good", "ok", "{}")}
