"""Plain-Python versions of the document jobs, written straight from their rules.

They read the tables with pyarrow and loop over rows: slow, obvious and
independent of the Spark code they check.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import struct
from pathlib import Path

import pyarrow.parquet as pq

FLOATS = ("mag", "cdi", "mmi", "dmin", "rms", "gap")
INTS = ("tz", "felt", "tsunami", "sig", "nst")
PROPS = ("place", "mag", "time", "updated", "tz", "url", "detail", "felt", "cdi", "mmi", "alert", "status",
         "tsunami", "sig", "net", "code", "ids", "sources", "types", "nst", "dmin", "rms", "gap", "magType",
         "type", "title")
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(Path(root) / f"{name}.parquet").to_pylist()


def f32(x):
    if x is None:
        return None
    return struct.unpack("f", struct.pack("f", float(x)))[0]


def parse(body: str):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def reply_reason(r: dict):
    if r["http_status"] != 200:
        return "http_status"
    if r["body"].strip() == "":
        return "empty_body"
    if parse(r["body"]) is None:
        return "invalid_json"
    return None


def number(v):
    """(value as float or None, bad flag) for a loosely typed float field."""
    if v is None:
        return None, False
    if isinstance(v, bool):
        return None, True
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and NUMBER.match(v):
        x = float(v)
    else:
        return None, True
    if math.isnan(x) or math.isinf(x):
        return None, True
    return x, False


def malformed(f: dict) -> bool:
    p, g = f.get("properties"), f.get("geometry")
    if p is None or g is None:
        return True
    c = g.get("coordinates")
    if c is None or len(c) < 3:
        return True
    return any(number(p.get(k))[1] for k in FLOATS)


def features(doc: dict) -> list:
    return doc.get("features") or []


def utc_text(ms):
    if ms is None:
        return None
    ms = int(ms) if not isinstance(ms, str) else int(ms)
    t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return t.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")


def area_after_of(place):
    if place is None:
        return None
    parts = place.split("of")
    return parts[1] if len(parts) > 1 else None


def _int(v):
    if v is None:
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def event_row(f: dict) -> tuple:
    p, c = f["properties"], f["geometry"]["coordinates"]
    out = []
    for k in PROPS:
        v = p.get(k)
        if k in FLOATS:
            v = f32(number(v)[0])
        elif k in ("time", "updated"):
            v = utc_text(v)
        elif k in INTS:
            v = _int(v)
        out.append(v)
    out.append(tuple(f32(c[i]) if c[i] is not None else None for i in range(3)))
    return tuple(out)


def replies(root: str, feed: str | None = None) -> list[dict]:
    feeds = {s["source_id"]: s["feed"] for s in table(root, "feed_sources")}
    out = []
    for r in table(root, "feed_documents"):
        if r["source_id"] not in feeds:
            continue
        r = dict(r, feed=feeds[r["source_id"]])
        if feed is None or r["feed"] == feed:
            out.append(r)
    return out


def landed(rs: list[dict]) -> dict:
    """Slot -> the last landable reply, in fetch order."""
    slots = {}
    for r in sorted(rs, key=lambda r: (r["fetched_at"], r["doc_id"])):
        if reply_reason(r) is None:
            slots[(r["source_id"], r["run_date"])] = r
    return slots


def slot_rows(r: dict) -> list[tuple]:
    doc = parse(r["body"])
    if any(malformed(f) for f in features(doc)):
        return []
    return [event_row(f) + (area_after_of(f["properties"].get("place")),) for f in features(doc)]
