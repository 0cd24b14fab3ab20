"""Restating, auditing, compacting and growing a hit store, on hits made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from tests.fixture_requests import B, DOMAIN, SALT, domains_df, requests_df
from webtraffic.operators import audit, ingest, portfolio
from webtraffic.plans import jobs
from webtraffic.schema import DOMAINS, HITS, LOG_LINES
from webtraffic.sources import store
from webtraffic.sources.log_lines import dedupe_log_lines
from webtraffic.sources.tables import read_hits

T0 = dt.datetime(2024, 3, 1, 8)


def hit(request_id, agent=B, is_bot=False, is_direct=True, referer="", day=T0.date(), domain=DOMAIN, visitor="v1"):
    return (request_id, domain, T0, day, visitor, DOMAIN, "/", referer, agent, "", is_bot, is_direct)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_restating_follows_the_rule_and_drops_doubled_batches(spark):
    long_agent = B + "x" * (500 - len(B))
    stored = [
        hit(1), hit(1),
        hit(2, agent="Mozilla/5.0 SomeCrawler"),
        hit(3, is_bot=True, is_direct=False),
        hit(4, agent=long_agent, is_bot=True, is_direct=False),
        hit(5, referer=" ", is_direct=True),
        hit(None), hit(None),
    ]
    restated = audit.restated_hits(spark.createDataFrame(stored, HITS))
    assert rows(restated) == Counter([
        hit(1),
        hit(2, agent="Mozilla/5.0 SomeCrawler", is_bot=True, is_direct=False),
        hit(3),
        hit(4, agent=long_agent, is_bot=True, is_direct=False),
        hit(5, referer=" ", is_direct=False),
        hit(None), hit(None),
    ])
    assert rows(audit.restated_hits(restated)) == rows(restated)


def test_lost_requests_are_counted_on_the_days_of_the_store(spark):
    requests, domains = requests_df(spark), domains_df(spark)
    hits = ingest.build_hits(requests, domains, SALT)
    # Request 8 is a report view; 12 to 14 come after the store's last day.
    kept = hits.where("request_id not in (1, 3, 7) and day < '2024-03-05'")
    lost = audit.lost_requests(requests.union(requests), domains, kept.union(kept))
    day = dt.date
    assert rows(lost) == Counter([
        (DOMAIN, day(2024, 3, 1), 6, 2, 1), (DOMAIN, day(2024, 3, 2), 2, 1, 1), (DOMAIN, day(2024, 3, 4), 2, 0, 0),
    ])
    assert audit.lost_requests(requests, domains, kept.limit(0)).count() == 0


def test_compacting_keeps_every_row_in_one_file_per_day(spark, tmp_path):
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    hits = spark.createDataFrame([hit(i % 7 or None, day=days[i % 3]) for i in range(60)], HITS)
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    hits.repartition(5).write.partitionBy("day").parquet(old)
    assert rows(store.compact(spark, old, new)) == rows(hits) == rows(read_hits(spark, old))
    assert [len(list((tmp_path / "new" / f"day={d}").glob("*.parquet"))) for d in days] == [1, 1, 1]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.compact(spark, old, new)


def test_recording_a_log_again_changes_no_figure(spark, tmp_path):
    tables, kept, refused = (str(tmp_path / n) for n in ("tables", "store", "quarantine"))
    requests_df(spark).write.parquet(f"{tables}/requests.parquet")
    domains_df(spark).write.parquet(f"{tables}/domains.parquet")
    for salt in ("", "short", "CHANGE_ME-to-a-long-secret"):
        with pytest.raises(ValueError):
            jobs.record_and_report(spark, tables, kept, refused, salt)
    assert not (tmp_path / "store").exists() and not (tmp_path / "quarantine").exists()
    first = rows(jobs.record_and_report(spark, tables, kept, refused, SALT, "2024-03-31"))
    assert first and first == rows(jobs.record_and_report(spark, tables, kept, refused, SALT, "2024-03-31"))


def test_renewal_review_compares_two_years(spark):
    day, end = dt.date, dt.date(2024, 12, 31)
    hits = [
        hit(1, day=end, domain="a"), hit(2, day=end, domain="a"), hit(3, day=end, domain="a", visitor="v2"),
        hit(4, day=end - dt.timedelta(364), domain="a"), hit(5, day=end - dt.timedelta(365), domain="a"),
        hit(6, day=end - dt.timedelta(729), domain="a", is_bot=True, is_direct=False),
        hit(7, day=end + dt.timedelta(1), domain="a"),
        hit(8, day=end - dt.timedelta(728), domain="b"), hit(9, domain=None),
    ]
    domains = spark.createDataFrame([(i, d, None, False, None, None) for i, d in enumerate("abc")], DOMAINS)
    review = portfolio.renewal_review(spark.createDataFrame(hits, HITS), domains, end)
    assert rows(review) == Counter([
        (0, "a", day(2023, 1, 2), 3, 1, 2), (1, "b", day(2023, 1, 3), 0, None, None), (2, "c", None, 0, None, None),
    ])


def test_first_whole_line_of_a_request_stays(spark):
    later = T0 + dt.timedelta(seconds=1)
    lines = [
        (1, "north", T0, '{"request_id": 1, "ts": "broken"}'),
        (2, "south", later, '{"request_id": 1, "ts": 5, "host": "late"}'),
        (4, "north", T0, '{"request_id": 1, "ts": 5, "host": "second"}'),
        (3, "south", T0, '{"ts": 5, "request_id": 1, "host": null}'),
        (5, "north", T0, '{"ts": 5}'),
        (6, "south", T0, '{"ts": 5, "request_id": null}'),
    ]
    kept, bad = dedupe_log_lines(spark.createDataFrame(lines, LOG_LINES))
    assert sorted((r.line_id, r.collector, r.request_id, r.host) for r in kept.collect()) == [
        (3, "south", 1, None), (5, "north", None, None), (6, "south", None, None),
    ]
    assert [r.line_id for r in bad.collect()] == [1]


def test_recording_reads_only_the_blocks_of_ids_it_touches(spark, tmp_path):
    path, block = str(tmp_path / "store"), 1 << store.ID_BLOCK_BITS
    stored = [hit(n * block + i) for n in range(9) for i in range(3)]
    store.append_hits(spark.createDataFrame(stored[:15], HITS), path)
    assert store.merge_hits(spark, path, spark.createDataFrame(stored[15:], HITS)).count() == 12
    # One id is stored already, with other values, and one is new.
    batch = spark.createDataFrame([hit(2 * block, agent="late"), hit(8 * block + 7), hit(None)], HITS)
    ids = store.stored_ids(spark, path, batch)
    folders = spark.read.parquet(f"{path}/_ids").where("request_id is not null").select("folder").distinct()
    assert sorted(r.folder for r in folders.collect()) == list(range(9))
    plan = ids._jdf.queryExecution().executedPlan().toString()
    assert "IN (2,8)" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.request_id for r in ids.collect()] == [2 * block]
    assert sorted(str(r.request_id) for r in store.merge_hits(spark, path, batch).collect()) == [str(8 * block + 7), "None"]
    assert read_hits(spark, path).count() == len(stored) + 2
