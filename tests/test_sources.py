"""Readers, collector lines, the hit store and the CSV export."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from webtraffic.operators import ingest, reports
from webtraffic.schema import HITS, LOG_LINES, REQUESTS
from webtraffic.sources import store
from webtraffic.sources.log_lines import parse_log_lines
from webtraffic.sources.tables import read_hits, read_requests

T0 = dt.datetime(2025, 3, 1, 12, 0, 0, 123456)

# Made-up request rows with nulls, empty strings, a lone space and quotes.
REQUEST_ROWS = [
    (1, T0, T0, "a.example", "192.0.2.1", None, "a.example", "/?q=1", None, "Mozilla/5.0", "en"),
    (2, None, T0, "a.example", "", "", None, "", "", "", None),
    (3, T0, T0, "b.example", None, "203.0.113.9", 'x,"y"', "/é", " ", "curl/8", "pl"),
]


def test_request_log_reads_the_same_from_every_format(spark, tmp_path):
    df = spark.createDataFrame(REQUEST_ROWS, REQUESTS)
    for fmt in ["parquet", "json", "csv"]:
        path = str(tmp_path / fmt)
        # Spark's text writers default to milliseconds; keep the microseconds.
        writer = (
            df.write.option("header", True)
            .option("escape", '"')
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
        getattr(writer, fmt)(path)
        back = read_requests(spark, path, fmt)
        assert back.schema == REQUESTS
        assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == REQUEST_ROWS, fmt


def test_csv_of_another_writer_reads_back_unchanged(spark, tmp_path):
    import csv

    texts = ['/?q="x",y', 'a,b', '"', 'plain', ' spaced ', 'back\\slash"']
    path = tmp_path / "log.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(["request_id", "request_uri", "user_agent"])
        writer.writerows([i, t, t[::-1]] for i, t in enumerate(texts))
    back = {r.request_id: (r.request_uri, r.user_agent) for r in read_requests(spark, str(path), "csv").collect()}
    assert back == {i: (t, t[::-1]) for i, t in enumerate(texts)}


def test_missing_optional_columns_read_as_null(spark, tmp_path):
    df = spark.createDataFrame(REQUEST_ROWS, REQUESTS).drop("request_id", "domain")
    path = str(tmp_path / "noids")
    df.write.option("header", True).csv(path)
    back = read_requests(spark, path, "csv")
    assert back.where(F.col("request_id").isNotNull() | F.col("domain").isNotNull()).count() == 0
    assert back.count() == 3


def test_missing_store_reads_as_empty_only_when_allowed(spark, tmp_path):
    missing = str(tmp_path / "nothing-here")
    empty = read_hits(spark, missing, missing_ok=True)
    assert empty.count() == 0 and empty.schema == HITS
    with pytest.raises(Exception):
        read_hits(spark, missing).count()


# Made-up collector lines: valid, escaped, reordered, broken in each way.
LINES = [
    (1, '{"request_id": 1, "ts": 1741000000, "domain": "a.example", "user_agent": "M\\u00fcller"}', True),
    (2, '  {"ts": 1741000000, "request_id": 2, "extra": {"n": [1, 2]}}\n', True),
    (3, '{"request_id": 3, "ts": 1741000000, "user_agent": "Müller"}', True),
    (4, '{"request_id": 4, "ts": "2025-03-03T10:00:00Z"}', False),
    (5, '{"request_id": 5}', False),
    (6, '{"request_id": 6, "ts": null}', False),
    (7, '{"request_id": 7, "ts": 1741000000, "host": 5}', False),
    (8, '[1, 2]', False),
    (9, '', False),
    (10, 'GET / HTTP/1.1', False),
    (11, '{"request_id": 11, "ts": 1741000000, "host": "a', False),
    (12, '{"request_id": 12, "ts": 1.5}', False),
    (13, '{"request_id": "13", "ts": 1741000000}', False),
    (14, '{"request_id": 14, "ts": 1741000000} garbage', False),
    (15, '{"request_id": 15, "ts": 1741000000}{"request_id": 16, "ts": 1741000000}', False),
    (16, '{"request_id": 16, "ts": 1741000000}, {"request_id": 17, "ts": 1741000000}', False),
    (17, '{"request_id": 17, "ts": 1741000000}]', False),
]


def test_collector_lines_are_validated_by_json_type(spark):
    rows = [(i, "c1", T0, line) for i, line, _ in LINES]
    good, bad = parse_log_lines(spark.createDataFrame(rows, LOG_LINES))
    assert sorted(r.line_id for r in good.collect()) == [i for i, _, ok in LINES if ok]
    assert sorted(r.line_id for r in bad.collect()) == [i for i, _, ok in LINES if not ok]
    agents = {r.line_id: r.user_agent for r in good.collect()}
    assert agents[1] == agents[3] == "Müller"
    assert good.where("line_id = 1").first().ts == dt.datetime(2025, 3, 3, 11, 6, 40)


def _hits(spark):
    from tests.fixture_requests import SALT, domains_df, requests_df

    return ingest.build_hits(requests_df(spark), domains_df(spark), SALT)


def test_merge_is_idempotent_and_keeps_stored_rows(spark, tmp_path):
    hits = _hits(spark)
    path = str(tmp_path / "store")
    store.append_hits(hits.where("request_id <= 5"), path)
    added = store.merge_hits(spark, path, hits).count()
    again = store.merge_hits(spark, path, hits).count()
    assert (added, again) == (8, 0)
    assert sorted(r.request_id for r in read_hits(spark, path).collect()) == sorted(
        r.request_id for r in hits.collect()
    )


def test_erasing_a_domain_twice_equals_once(spark, tmp_path):
    hits = _hits(spark).unionByName(_hits(spark).withColumn("domain", F.lit("other.example")))
    path = str(tmp_path / "store")
    store.append_hits(hits, path)
    once = store.erase_domain(spark, path, "main.example", str(tmp_path / "v1"))
    twice = store.erase_domain(spark, str(tmp_path / "v1"), "main.example", str(tmp_path / "v2"))
    assert once.count() == twice.count() == 13
    assert {r.domain for r in twice.collect()} == {"other.example"}


def test_daily_refresh_equals_full_recompute(spark, tmp_path):
    hits = _hits(spark)
    path = str(tmp_path / "store")
    store.append_hits(hits.where("day <= date'2024-03-01'"), path)
    daily = reports.daily_visitors(read_hits(spark, path), ("domain",))
    fresh = store.merge_hits(spark, path, hits)
    refreshed = store.refresh_daily(read_hits(spark, path), daily, fresh)
    full = reports.daily_visitors(read_hits(spark, path), ("domain",))
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, full.collect()))


def test_two_logs_accumulate_in_one_store_with_few_files_per_day(spark, data_root, tmp_path):
    from webtraffic.plans import jobs

    store, bad = str(tmp_path / "hits"), str(tmp_path / "bad")
    tables = str(data_root / "sf0.001")
    first = jobs.ingest_request_log(spark, tables, store_path=store, quarantine_path=bad).count()
    assert jobs.ingest_request_log(spark, tables, store_path=store, quarantine_path=bad).count() == first > 0
    days = [d for d in (tmp_path / "hits").iterdir() if d.name.startswith("day=")]
    assert all(len(list(d.glob("*.parquet"))) == 1 for d in days)


def test_broken_json_request_lines_are_quarantined_with_their_text(spark, tmp_path):
    path = tmp_path / "log.json"
    # Made-up log lines: one good, one cut short, one plain text.
    path.write_text(
        '{"request_id": 1, "ts": "2025-03-01T00:00:00Z", "received_at": "2025-03-01T00:00:01Z", "domain": "a.example"}\n'
        '{"request_id": 2, "ts": "2025-03-01T00:00:00Z", "dom\n'
        "not json at all\n"
    )
    requests = read_requests(spark, str(path), "json", keep_corrupt=True)
    good, bad = ingest.split_invalid(requests)
    assert [r.request_id for r in good.collect()] == [1]
    assert sorted(r._corrupt_record for r in bad.collect()) == sorted(
        ['{"request_id": 2, "ts": "2025-03-01T00:00:00Z", "dom', "not json at all"]
    )
