"""Streams over a small made-up log: equal to batch, across stops and restarts."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.fixture_requests import SALT, domains_df, requests_df
from webtraffic.operators import ingest, reports
from webtraffic.sources.store import append_hits
from webtraffic.sources.tables import read_hits
from webtraffic.streaming import requests as streams


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def arriving(spark, tmp_path):
    """The fixture log, each row twice (a repeated line), in three arrival slices."""
    base = requests_df(spark)
    log = base.unionByName(base).withColumn(
        "received_at", F.col("ts") + F.expr("INTERVAL 1 HOUR") * F.col("request_id")
    )
    source = str(tmp_path / "source")

    def deliver(k):
        log.where(F.col("request_id").between(5 * k + 1, 5 * k + 5)).write.mode("append").parquet(source)
        return streams.read_request_stream(spark, source)

    return log, deliver


def test_streamed_hits_equal_batch_hits(spark, tmp_path, arriving):
    log, deliver = arriving
    out, bad, ckpt = (str(tmp_path / n) for n in ("hits", "bad", "ckpt"))
    for k in range(3):
        for q in streams.start_hit_stream(deliver(k), domains_df(spark), SALT, out, bad, ckpt, available_now=True):
            q.awaitTermination()
    batch = ingest.ingest_hits(log, domains_df(spark), SALT)
    assert _rows(read_hits(spark, out)) == _rows(batch)


def test_late_files_and_late_copies_are_recorded_once(spark, tmp_path):
    """A file received three days late is stored, and copies days apart give one hit."""
    base = requests_df(spark)
    out, bad, ckpt, source = (str(tmp_path / n) for n in ("hits", "bad", "ckpt", "source"))
    for ids, day in [((1, 8), 10), ((9, 12), 11), ((13, 99), 8), ((1, 12), 15)]:
        received = F.lit(dt.datetime(2024, 3, day))
        log = base.where(F.col("request_id").between(*ids)).withColumn("received_at", received)
        log.write.mode("append").parquet(source)
        arriving = streams.read_request_stream(spark, source)
        for q in streams.start_hit_stream(arriving, domains_df(spark), SALT, out, bad, ckpt, available_now=True):
            q.awaitTermination()
    assert _rows(read_hits(spark, out)) == _rows(ingest.ingest_hits(base, domains_df(spark), SALT))


def test_requests_of_one_file_are_dealt_out_before_the_recording_rule(spark, tmp_path, arriving, monkeypatch):
    _, deliver = arriving
    plans = []
    monkeypatch.setattr(
        streams, "merge_hits", lambda _, path, hits: plans.append(hits._jdf.queryExecution().executedPlan().toString())
    )
    out, bad, ckpt = (str(tmp_path / n) for n in ("hits", "bad", "ckpt"))
    for q in streams.start_hit_stream(deliver(0), domains_df(spark), SALT, out, bad, ckpt, available_now=True):
        q.awaitTermination()
    [plan] = plans
    # The one shuffle of requests lies below the bot rule and also serves to tell copies apart.
    assert plan.count("Exchange hashpartitioning(request_id") == 1
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning(request_id")


def test_requests_of_many_files_are_recorded_without_dealing_them_out(spark, tmp_path, monkeypatch):
    log = requests_df(spark)
    source, out, bad, ckpt = (str(tmp_path / n) for n in ("source", "hits", "bad", "ckpt"))
    for _ in range(2):  # Every request arrives twice, in files of its own.
        log.repartition(3).write.mode("append").parquet(source)
    monkeypatch.setattr(streams, "cores", lambda _: 2)
    monkeypatch.setattr(streams, "LARGE_BATCH", 1)
    plans, merge = [], streams.merge_hits

    def merged(session, path, hits, written=False):
        plans.append((written, hits._jdf.queryExecution().executedPlan().toString()))
        return merge(session, path, hits, written)

    monkeypatch.setattr(streams, "merge_hits", merged)
    arriving = streams.read_request_stream(spark, source)
    for q in streams.start_hit_stream(arriving, domains_df(spark), SALT, out, bad, ckpt, available_now=True):
        q.awaitTermination()
    [(written, plan)] = plans
    assert written and "Exchange hashpartitioning" not in plan
    assert _rows(read_hits(spark, out)) == _rows(ingest.ingest_hits(log, domains_df(spark), SALT))


@pytest.fixture
def recording(spark, tmp_path, arriving):
    """Records one more slice into a hit store and returns the store as a stream."""
    _, deliver = arriving
    store, bad, ckpt = (str(tmp_path / n) for n in ("store", "store-bad", "store-ckpt"))

    def record(k):
        for q in streams.start_hit_stream(deliver(k), domains_df(spark), SALT, store, bad, ckpt, available_now=True):
            q.awaitTermination()
        return streams.read_hit_stream(spark, store)

    return record


def test_running_aggregates_equal_batch_after_restarts(spark, tmp_path, arriving, recording):
    log, _ = arriving
    paths = [str(tmp_path / n) for n in ("h", "hc", "t", "tc", "p", "pc")]
    for k in range(3):
        hits = recording(k)
        for q in [
            streams.start_hour_histogram_stream(hits, paths[0], paths[1], available_now=True),
            streams.start_totals_stream(hits, paths[2], paths[3], available_now=True),
            streams.start_top_paths_stream(hits, paths[4], paths[5], available_now=True),
        ]:
            q.awaitTermination()
    batch = ingest.ingest_hits(log, domains_df(spark), SALT)
    assert _rows(streams.hour_histogram_from_changelog(spark, paths[0])) == _rows(
        reports.hour_histogram(batch, ("domain",))
    )
    assert _rows(streams.totals_from_changelog(spark, paths[2])) == _rows(reports.traffic_counts(batch, ("domain",)))
    assert _rows(streams.top_paths_from_changelog(spark, paths[4], 25)) == _rows(
        reports.top_paths(batch, 25, ("domain",))
    )


def test_daily_stream_emits_closed_days_only(spark, tmp_path, arriving):
    _, deliver = arriving
    out, ckpt = str(tmp_path / "daily"), str(tmp_path / "daily-ckpt")
    for k in range(3):
        streams.start_daily_visitor_stream(
            deliver(k), domains_df(spark), SALT, out, ckpt, delay="1 day", available_now=True
        ).awaitTermination()
    days = {r.day: (r.direct_uniques, r.uniques, r.bot_hits) for r in spark.read.parquet(out).collect()}
    # The newest event is 2024-03-05 18:10, so the watermark is 2024-03-04 18:10:
    # March 1 and 2 have closed, March 4 and 5 are still open.
    assert days == {
        dt.date(2024, 3, 1): (2, 3, 1),
        dt.date(2024, 3, 2): (1, 2, 0),
    }


def test_open_days_are_those_the_daily_stream_has_not_closed(spark, tmp_path, arriving, recording):
    log, _ = arriving
    out, ckpt = str(tmp_path / "open"), str(tmp_path / "open-ckpt")
    source = str(tmp_path / "source")
    seen = []
    for k in range(3):
        hits = recording(k)
        requests = streams.read_request_stream(spark, source)
        for q in streams.start_open_day_stream(requests, hits, out, ckpt, delay_days=1, available_now=True):
            q.awaitTermination()
        seen.append(_rows(streams.open_days_from_changelog(spark, out, delay_days=1)))
        so_far = log.where(F.col("request_id") <= 5 * k + 5)
        newest = so_far.agg(F.max("ts")).first()[0]
        daily = reports.daily_visitors(ingest.ingest_hits(so_far, domains_df(spark), SALT), ("domain",))
        assert seen[-1] == _rows(daily.where(F.col("day") >= F.lit(newest.date() - dt.timedelta(days=1))))
    assert seen[0] and seen[0] != seen[-1]


def test_reports_are_empty_before_the_first_request(spark, tmp_path):
    source, store, out, ckpt = (str(tmp_path / n) for n in ("source", "store", "out", "ckpt"))
    requests_df(spark).limit(0).write.parquet(source)
    append_hits(ingest.build_hits(requests_df(spark).limit(0), domains_df(spark), SALT), store)
    requests, hits = streams.read_request_stream(spark, source), streams.read_hit_stream(spark, store)
    started = [
        streams.start_totals_stream(hits, f"{out}/totals", f"{ckpt}/totals", available_now=True),
        *streams.start_open_day_stream(requests, hits, f"{out}/open", f"{ckpt}/open", available_now=True),
    ]
    for q in started:
        q.awaitTermination()
    assert streams.totals_from_changelog(spark, f"{out}/totals").collect() == []
    assert streams.open_days_from_changelog(spark, f"{out}/open").collect() == []


def test_compacted_changelog_reads_the_same(spark, tmp_path, recording):
    log, ckpt = str(tmp_path / "t"), str(tmp_path / "tc")
    snap = str(tmp_path / "snapshot")
    keys, values = ["domain", "visitor"], ["hits", "bots", "direct", "human", "first_day"]
    for k in range(3):
        streams.start_totals_stream(recording(k), log, ckpt, available_now=True).awaitTermination()
        if k == 1:
            streams.compact_changelog(spark, log, keys, values, snap)
    full = _rows(streams.latest_versions(spark, log, keys, values))
    assert _rows(streams.latest_versions(spark, log, keys, values, snapshot=snap)) == full
    assert _rows(streams.totals_from_changelog(spark, log, snapshot=snap)) == _rows(
        streams.totals_from_changelog(spark, log)
    )


def test_state_has_no_more_partitions_than_cores(spark, tmp_path, recording):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 3))
    try:
        streams.start_totals_stream(recording(0), str(tmp_path / "t"), str(tmp_path / "tc"), available_now=True).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([p for p in (tmp_path / "tc/state/0").iterdir() if p.name.isdigit()]) == cores
