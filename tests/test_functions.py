"""Column helpers against brute-force Python versions and known edge cases."""

import datetime as dt
import hashlib
import hmac

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from webtraffic.functions.hashing import InvalidSaltError, validate_salt, visitor_id
from webtraffic.functions.rounding import bar_units, percent_of_peak, rate_per_week
from webtraffic.functions.text import dot_suffixes, last_query_param, referer_host, utf8_prefix
from webtraffic.functions.timefn import utc_day, utc_hour, week_start

B = "Mozilla/5.0 (X11; Linux x86_64) Firefox/128.0"


def column_values(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


@pytest.mark.parametrize(
    "salt, ip, day, expected",
    [
        ("fixture-salt-0123456789abcdef", "192.0.2.1", "2024-03-01", "2f2071c36a09d40d"),
        ("k" * 64, "192.0.2.1", "2024-03-01", "9b18ff04f5a6dc8a"),
        ("k" * 65, "192.0.2.1", "2024-03-01", "648acfb308c70829"),
    ],
)
def test_visitor_ids(spark, salt, ip, day, expected):
    df = spark.createDataFrame([(ip, dt.date.fromisoformat(day))], "ip string, day date")
    got = df.select(visitor_id(salt.encode(), F.col("ip"), F.col("day"))).first()[0]
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.text(min_size=16, max_size=90), st.text(max_size=40))
def test_visitor_id_is_python_hmac(spark, salt, ip):
    day = dt.date(2025, 1, 2)
    df = spark.createDataFrame([(ip, day)], "ip string, day date")
    got = df.select(visitor_id(salt.encode(), F.col("ip"), F.col("day"))).first()[0]
    want = hmac.new(salt.encode(), f"{ip}|2025-01-02".encode(), hashlib.sha256).hexdigest()[:16]
    assert got == want


@pytest.mark.parametrize("salt", ["", "x" * 15, "CHANGE_ME_to_a_long_secret"])
def test_weak_salts_are_refused(salt):
    with pytest.raises(InvalidSaltError):
        validate_salt(salt)


def python_prefix(s, n):
    out = b""
    for ch in s:
        b = ch.encode()
        if len(out) + len(b) > n:
            break
        out += b
    return out.decode()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "é", "€", "𝄞", " "]), max_size=12), min_size=1, max_size=10), st.integers(1, 9))
def test_utf8_prefix_matches_brute_force(spark, values, cap):
    assert column_values(spark, values, lambda c: utf8_prefix(c, cap)) == [python_prefix(v, cap) for v in values]


def test_byte_caps_at_the_boundary(spark):
    values = ["x" * 499, "x" * 500, "x" * 501, "x" * 499 + "é"]
    got = column_values(spark, values, lambda c: F.octet_length(utf8_prefix(c, 500)))
    assert got == [499, 500, 500, 499]


@pytest.mark.parametrize(
    "uri, expected",
    [
        ("/p?csv=1&stats=fixture-token", "fixture-token"),
        ("/?stats=x&stats=fixture-token", "fixture-token"),
        ("/?stats=fixture%2Dtoken", "fixture-token"),
        ("/?st%61ts=fixture-token", "fixture-token"),
        ("/?stats=fixture-token&stats=x", "x"),
        ("/?stats[]=fixture-token", None),
        ("/?stats=%zz", None),
        ("/?stats", ""),
        ("/?stats=a+b", "a b"),
        ("/no-query", None),
        (None, None),
    ],
)
def test_last_stats_parameter(spark, uri, expected):
    assert column_values(spark, [uri], lambda c: last_query_param(c, "stats")) == [expected]


@pytest.mark.parametrize(
    "referer, host",
    [
        ("https://WWW.Example.TEST:8080/a", "www.example.test"),
        ("http://x.example?q=1", "x.example"),
        ("android-app://com.mail.example/", "com.mail.example"),
        ("no scheme here", None),
    ],
)
def test_referer_host(spark, referer, host):
    assert column_values(spark, [referer], referer_host) == [host]


def test_dot_suffixes(spark):
    assert column_values(spark, ["a.b.example"], dot_suffixes) == [["a.b.example", "b.example", "example"]]


@pytest.mark.parametrize(
    "direct, days, rate", [(19, 20, 6.7), (9, 140, 0.5), (6, 10, 4.2), (0, 1, 0.0), (370, 30, 86.3)]
)
def test_exact_weekly_rate(spark, direct, days, rate):
    df = spark.createDataFrame([(direct, days)], "d long, n long")
    assert df.select(rate_per_week(F.col("d"), F.col("n"))).first()[0] == rate


def test_percent_and_bar_rounding(spark):
    df = spark.createDataFrame([(2, 3)], "v long, p long")
    row = df.select(percent_of_peak(F.col("v"), F.col("p")), bar_units(F.col("v"), F.col("p"), 40)).first()
    assert tuple(row) == (66.7, 27)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_day_and_hour_ignore_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP '2024-03-01 23:59:59.75 UTC' AS ts, TIMESTAMP '1970-01-01 00:00:00 UTC' AS z")
        row = df.select(utc_day(F.col("ts")), utc_hour(F.col("ts")), utc_day(F.col("z"))).first()
        assert tuple(row) == (dt.date(2024, 3, 1), 23, dt.date(1970, 1, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_starts_on_monday(spark):
    days = [dt.date(2025, 3, d) for d in range(1, 11)]
    got = column_values(spark, days, week_start, "d date")
    assert got == [d - dt.timedelta(days=d.weekday()) for d in days]


def test_jobs_refuse_to_run_without_a_salt(spark, data_root, tmp_path):
    from webtraffic.functions.hashing import InvalidSaltError
    from webtraffic.plans import jobs, settings

    before = spark.conf.get("spark.webtraffic.salt")
    tables, quarantine = str(data_root / "sf0.001"), tmp_path / "quarantine"
    try:
        spark.conf.unset("spark.webtraffic.salt")
        with pytest.raises(ValueError, match="salt"):
            jobs.build_hits(spark, tables)
        spark.conf.set("spark.webtraffic.salt", "")
        with pytest.raises(InvalidSaltError):
            jobs.ingest_json_log_lines(spark, tables, quarantine_path=str(quarantine))
        assert not quarantine.exists()
        spark.conf.set("spark.webtraffic.salt", "a-private-salt-of-enough-bytes")
        assert settings.salt(spark) == "a-private-salt-of-enough-bytes"
        assert settings.salt(spark, "another-salt-of-enough-bytes") == "another-salt-of-enough-bytes"
    finally:
        spark.conf.set("spark.webtraffic.salt", before)


def test_report_date_defaults_to_today(spark):
    import datetime as dt

    from webtraffic.plans import settings

    before = spark.conf.get("spark.webtraffic.as_of")
    try:
        spark.conf.unset("spark.webtraffic.as_of")
        assert abs((settings.as_of(spark) - dt.date.today()).days) <= 1
        assert settings.as_of(spark, "2024-02-29") == dt.date(2024, 2, 29)
    finally:
        spark.conf.set("spark.webtraffic.as_of", before)
