"""Property tests: decoding, domain labels and local days against plain-Python versions."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickstar.functions.times import date_key_of
from clickstar.operators.decode import decode_events
from clickstar.operators.enrich import enrich_tld
from clickstar.schema import EVENT_FIELDS, RECORD_SCHEMA

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

# Control characters are left out: inside nested values their JSON escapes
# may differ in letter case (\u001F or \u001f) while meaning the same.
text = st.text(alphabet=st.characters(exclude_categories=("Cs", "Cc")), max_size=12)

def values(strings):
    scalar = st.one_of(
        strings,
        st.integers(min_value=-(2**53), max_value=2**53),
        st.sampled_from([0.5, 2.25, -7.125, 1e-3]),
        st.booleans(),
        st.none(),
    )
    return st.recursive(
        scalar, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(strings, inner, max_size=3)), max_leaves=6
    )


field_values = {f: values(text) for f in (*EVENT_FIELDS, "ID", "extra")}
message = st.fixed_dictionaries({}, optional=field_values)


def expected_event(obj):
    """The event fields a message should decode to, or None when rejected."""
    out = {}
    for field in EVENT_FIELDS:
        v = obj.get(field)
        if field == "time_stamp":
            out[field] = v if isinstance(v, int) and not isinstance(v, bool) else None
        elif v is None:
            out[field] = None
        elif isinstance(v, str):
            out[field] = v
        else:
            out[field] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return out if any(v is not None for v in out.values()) else None


@SETTINGS
@given(st.lists(message, min_size=20, max_size=40), st.booleans())
def test_decoding_matches_python_json(spark, messages, spaced):
    separators = (", ", ": ") if spaced else (",", ":")
    rows = [
        ("shop_events", 0, i, None, json.dumps(m, separators=separators, ensure_ascii=False).encode("utf-8"), None, 0)
        for i, m in enumerate(messages)
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())
    got = {r["offset"]: {f: r[f] for f in EVENT_FIELDS} for r in decode_events(df).collect()}
    for i, m in enumerate(messages):
        assert got.get(i) == expected_event(m), m


CATALOG = ["de", "uk", "com", "vn", "co", "tr", "eu"]
label = st.sampled_from(["www", "shop", "Velqaro", "example", "m", "co", "com", "de", "x1"])


@st.composite
def page_url(draw):
    scheme = draw(st.sampled_from(["", "http://", "HTTPS://", "//", "a+b.c-d://", "mailto:"]))
    user = draw(st.sampled_from(["", "u@", "u:p@", "a@b@"]))
    labels = draw(st.lists(label, min_size=1, max_size=3)) + [draw(st.sampled_from(CATALOG + ["zz", "123", ""]))]
    host = ".".join(labels) + draw(st.sampled_from(["", ".", ".."]))
    port = draw(st.sampled_from(["", ":8080", ":"]))
    rest = draw(st.sampled_from(["", "/", "/p?q=a@b.de", "?x=1:2", "#f", "/a b/c"]))
    pad = draw(st.sampled_from(["", " ", "\t", "  \n"]))
    return pad + scheme + user + host + port + rest + pad


def python_host(url):
    u = url.strip().lower()
    scheme = re.match(r"[a-z][a-z0-9+.\-]*:", u)
    if scheme and u[scheme.end():].startswith("//"):
        u = u[scheme.end() + 2:]
    elif u.startswith("//"):
        u = u[2:]
    ends = [i for i in (u.find("/"), u.find("?"), u.find("#")) if i >= 0]
    at = u.rfind("@", 0, min(ends) if ends else len(u))
    if at >= 0:
        u = u[at + 1:]
    stops = [i for i in (u.find(c) for c in "/?#:") if i >= 0]
    return u[: min(stops) if stops else len(u)].rstrip(".")


@SETTINGS
@given(st.lists(page_url(), min_size=30, max_size=60))
def test_domain_label_matches_python(spark, urls):
    catalog = spark.createDataFrame([(t, None) for t in CATALOG], "tld string, country_name string")
    df = spark.createDataFrame(list(enumerate(urls)), "i int, current_url string")
    got = {r["i"]: r["tld"] for r in enrich_tld(df, catalog).collect()}
    for i, url in enumerate(urls):
        last = python_host(url).split(".")[-1]
        assert got[i] == (last if last in CATALOG else ""), url


@st.composite
def local_time(draw):
    pad = st.sampled_from(["", " ", "\t", "  "])
    year = draw(st.integers(min_value=1000, max_value=2999))
    parts = [f"{year:04d}"]
    if draw(st.booleans()):
        month = draw(st.integers(min_value=0, max_value=13))
        parts.append(draw(st.sampled_from([str(month), f"{month:02d}"])))
        if draw(st.booleans()):
            day = draw(st.integers(min_value=0, max_value=32))
            parts.append(draw(st.sampled_from([str(day), f"{day:02d}"])))
    tail = draw(st.sampled_from(["", " 08:31:22", "T23:30:00-05:00", " 24:00:00", "x", "1", " junk", "-"]))
    return draw(pad) + "-".join(parts) + tail + draw(pad)


def python_day(text):
    """The local day by the rule, with Python's calendar deciding validity."""
    match = re.fullmatch(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?", text.strip(), re.S)
    if not match:
        return None
    year, month, day = int(match.group(1)), int(match.group(2) or 1), int(match.group(3) or 1)
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(local_time(), min_size=30, max_size=60))
def test_local_day_matches_python_calendar(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", date_key_of("t").alias("d")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_day(text), repr(text)
