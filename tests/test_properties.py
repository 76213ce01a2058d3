"""Property tests: the column rules against plain Python on generated text."""

from __future__ import annotations

import json
import math
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seismic_lake import functions as C

# Unicode White_Space characters (the property Java's (?U)\s matches).
WHITE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
         "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
PIECES = ["of", "Of", "OF", ",", " ", "km", "N", "SSW", "ne", "3", "12.5", "Vell", "Lofthaven", "Ærlund", "é"] + list(WHITE)
places = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12).map("".join))


def ustrip(s: str) -> str:
    return s.strip(WHITE)


def after_of(p):
    if p is None:
        return None
    parts = p.split("of")
    return parts[1] if len(parts) > 1 else None


def last_comma(p):
    if p is None:
        return None
    return ustrip(p.rsplit(",", 1)[1]) if "," in p else p


def last_comma_or_unknown(p):
    if p is None or "," not in p:
        return "Unknown"
    return ustrip(p.rsplit(",", 1)[1])


_WS = "[" + re.escape(WHITE) + "]"
_PREFIX = re.compile(r"^[0-9]+(?:\.[0-9]+)?" + _WS + "*km" + _WS + "+[nsew]{1,3}" + _WS + "+of" + _WS + "+",
                     re.IGNORECASE)


def clean(p):
    if p is None:
        return None
    return ustrip(_PREFIX.sub("", ustrip(p), count=1))


def _check(spark, values, fn_spark, fn_py):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(fn_spark("p")).collect()]
    assert got == [fn_py(v) for v in values]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(places, min_size=1, max_size=40))
def test_area_rules_match_python(spark, values):
    _check(spark, values, C.area_after_of, after_of)
    _check(spark, values, C.area_last_comma, last_comma)
    _check(spark, values, C.area_last_comma_or_unknown, last_comma_or_unknown)
    _check(spark, values, C.clean_area, clean)


NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
texts = st.one_of(
    st.none(),
    st.from_regex(NUMBER, fullmatch=True),
    st.sampled_from(["NaN", "Infinity", "-inf", "1e999", "", " 1", "1.5f", "0x1p3", "1,5", "٣"]),
    st.text(alphabet="0123456789.eE+- ", max_size=8),
)


def py_float(t):
    if t is None or not NUMBER.match(t):
        return None
    x = float(t)
    return None if math.isinf(x) or math.isnan(x) else x


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_loose_numbers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(C.loose_float("t").alias("f"), C.bad_number("t").alias("b")).collect()
    for v, r in zip(values, got):
        want = py_float(v)
        assert r.b == (v is not None and want is None), v
        if want is None:
            assert r.f is None, v
        else:
            import struct
            f32 = struct.unpack("f", struct.pack("f", want))[0] if abs(want) < 3.4e38 else math.inf
            assert r.f == f32 or (math.isinf(f32) and r.f is not None and math.isinf(r.f)), v


def test_white_space_list_is_the_unicode_property():
    # The characters above are exactly those Python and Unicode call white space,
    # apart from the four information separators Python also strips.
    py_space = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert py_space - set(WHITE) == {"\x1c", "\x1d", "\x1e", "\x1f"}
    assert all(unicodedata.category(c) in {"Zs", "Zl", "Zp", "Cc"} for c in WHITE)


# Generated JSON: keys avoid the document fields the read schema types, so a
# valid object is valid for both parsers.
_keys = st.sampled_from(["a", "b", "x y", "ü", "n1", "arr"])
_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                     st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=5))
_values = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(_keys, inner, max_size=3)), max_leaves=8)
_objects = st.dictionaries(_keys, _values, max_size=4)


@st.composite
def bodies(draw):
    text = json.dumps(draw(_objects), indent=draw(st.sampled_from([None, 2])), ensure_ascii=draw(st.booleans()))
    kind = draw(st.sampled_from(["as_is", "truncated", "trailing", "second", "array", "scalar", "nan"]))
    if kind == "truncated" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif kind == "trailing":
        text += draw(st.sampled_from([" junk", "}", "]", ",", " {}", "\n"]))
    elif kind == "second":
        text += draw(st.sampled_from([" ", ","])) + text
    elif kind == "array":
        text = "[" + text + "]"
    elif kind == "scalar":
        text = draw(st.sampled_from(["1", '"s"', "null", "true"]))
    elif kind == "nan" and text.endswith("}") and text != "{}":
        text = text[:-1] + ', "zz": NaN}'
    return text


def py_one_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@SETTINGS
@given(st.lists(bodies(), min_size=1, max_size=30))
def test_one_object_rule_matches_python(spark, texts):
    from seismic_lake.operators.features import parse_body

    df = spark.createDataFrame([(t,) for t in texts], "body string")
    _, ok = parse_body("body")
    got = [r[0] for r in df.select(ok).collect()]
    assert got == [py_one_object(t) for t in texts]


_MS = st.integers(min_value=-2_208_988_800_000, max_value=4_102_444_800_000)  # 1900 to 2100


@SETTINGS
@given(st.lists(st.one_of(st.none(), _MS), min_size=1, max_size=40),
       st.sampled_from(["UTC", "America/New_York", "Europe/Lisbon", "Asia/Kathmandu", "Pacific/Apia"]))
def test_utc_text_matches_python(spark, values, zone):
    import datetime as dt

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v,) for v in values], "ms bigint")
        got = [r[0] for r in df.select(C.epoch_ms_to_utc_text("ms")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    want = [None if v is None else (epoch + dt.timedelta(milliseconds=v)).strftime("%Y-%m-%d %H:%M:%S")
            for v in values]
    assert got == want
