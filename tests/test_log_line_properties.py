"""Collector-line parsing against Python's json module on generated lines."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from webtraffic.schema import LOG_LINES
from webtraffic.sources.log_lines import parse_log_lines

TEXT = ["domain", "remote_addr", "cf_connecting_ip", "host", "request_uri", "referer", "user_agent", "accept_language"]
values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8), st.just([1, 2]), st.just({"n": 1}),
)
objects = st.dictionaries(st.sampled_from(["ts", "request_id", "extra", *TEXT]), values, max_size=6)


@st.composite
def lines(draw):
    obj = draw(objects)
    if draw(st.booleans()):
        obj["ts"] = draw(st.integers(0, 2_000_000_000))
    if draw(st.booleans()):
        obj["host"] = draw(st.text(max_size=6))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    shape = draw(st.sampled_from(["as_is", "as_is", "as_is", "padded", "cut", "array", "plain", "more"]))
    if shape == "padded":
        text = f"  {text}\n"
    elif shape == "cut":
        text = text[: max(1, len(text) // 2)]
    elif shape == "array":
        text = json.dumps([obj])
    elif shape == "more":
        text += draw(st.sampled_from([" x", "{}", text, ",1", ", 1]", "]", "}", "//"]))
    elif shape == "plain":
        text = "GET / HTTP/1.1"
    return text


def python_valid(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ts = obj.get("ts")
    if not isinstance(ts, int) or isinstance(ts, bool):
        return None
    rid = obj.get("request_id")
    if rid is not None and (not isinstance(rid, int) or isinstance(rid, bool)):
        return None
    if any(obj.get(f) is not None and not isinstance(obj.get(f), str) for f in TEXT):
        return None
    return obj


@settings(max_examples=20, deadline=None)
@given(st.lists(lines(), max_size=15))
def test_validity_and_fields_match_python(spark, texts):
    received = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame([(i, "c", received, t) for i, t in enumerate(texts)], LOG_LINES)
    good, bad = parse_log_lines(df)
    parsed = {r.line_id: r for r in good.collect()}
    want = {i: python_valid(t) for i, t in enumerate(texts)}
    assert set(parsed) == {i for i, obj in want.items() if obj is not None}
    assert {r.line_id for r in bad.collect()} == {i for i, obj in want.items() if obj is None}
    for i, row in parsed.items():
        obj = want[i]
        assert row.request_id == obj.get("request_id")
        assert row.ts == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=obj["ts"])
        assert all(getattr(row, f) == obj.get(f) for f in TEXT)
