"""Laws that hold on the odd tables (nulls, repeated rows and repeated keys)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.sql_compare import assert_same_rows, duckdb_over
from webtraffic.operators import approx, reports
from webtraffic.plans import jobs
from webtraffic.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def hits(spark, odd):
    return jobs.read_hits_store(spark, odd).cache()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_reference_sql_on_odd_tables(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), duckdb_over(odd), reference_sql()[name])


def test_count_laws(hits):
    t = reports.traffic_counts(hits).first()
    assert t.direct + t.bots <= t.hits
    daily = reports.daily_visitors(hits, ("domain",)).collect()
    assert all(r.direct_uniques <= r.uniques for r in daily)
    assert sum(r.bot_hits for r in daily) == t.bots
    hours = reports.hour_histogram(hits).collect()
    assert len(hours) == 24 and sum(r.hits for r in hours) == t.hits - t.bots
    assert sum(r.hits for r in reports.top_paths(hits, None).collect()) == t.hits - t.bots
    assert sum(r.hits for r in reports.top_referers(hits, None).collect()) == t.hits - t.bots - t.direct


def test_per_domain_equals_separate_runs(hits):
    together = {(r.domain, r.hour): r.hits for r in reports.hour_histogram(hits, ("domain",)).collect()}
    some = [r.domain for r in hits.select("domain").distinct().limit(3).collect()]
    for d in some:
        alone = hits.where(F.col("domain").eqNullSafe(d))
        assert {(d, r.hour): r.hits for r in reports.hour_histogram(alone).collect()} == {
            k: v for k, v in together.items() if k[0] == d
        }


def test_ingested_hits_laws(spark, odd):
    hits = jobs.ingest_request_log(spark, odd)
    assert hits.where(F.col("is_direct") & F.col("is_bot")).count() == 0
    assert hits.where(~F.col("visitor").rlike("^[0-9a-f]{16}$")).count() == 0
    ids = Counter(r.request_id for r in hits.select("request_id").collect())
    assert max(ids.values()) == 1


def test_estimates_within_their_bounds(hits):
    exact = {r.domain: r.humans for r in reports.traffic_counts(hits, ("domain",)).collect()}
    for r in approx.approx_humans(hits).collect():
        assert abs(r.humans - exact[r.domain]) <= max(2, 0.05 * exact[r.domain])
    exact_daily = {(r.domain, r.day): r for r in reports.daily_visitors(hits, ("domain",)).collect()}
    estimated = approx.approx_daily_uniques(hits).collect()
    assert len(estimated) == len(exact_daily)
    for r in estimated:
        e = exact_daily[(r.domain, r.day)]
        assert abs(r.uniques - e.uniques) <= max(2, 0.05 * e.uniques)
        assert abs(r.direct_uniques - e.direct_uniques) <= max(2, 0.05 * e.direct_uniques)
        assert r.bot_hits == e.bot_hits


def test_heavy_paths_bounds(hits):
    counts = Counter()
    totals = Counter()
    for r in hits.where(~F.col("is_bot")).select("domain", "path").collect():
        counts[(r.domain, r.path)] += 1
        totals[r.domain] += 1
    found = {(r.domain, r.value): r.hits for r in approx.heavy_paths(hits).collect()}
    for (d, p), c in counts.items():
        if c >= 0.01 * totals[d]:
            assert (d, p) in found
        if c < 0.005 * totals[d]:
            assert (d, p) not in found
    assert all(abs(found[k] - counts[k]) <= 0.005 * totals[k[0]] for k in found)


def test_league_ranks_have_no_gaps(spark, odd):
    ranks = sorted(r["rank"] for r in jobs.domain_league_table(spark, odd).collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_heavy_paths_are_those_above_the_share(spark):
    import random

    rng = random.Random(5)
    # Made-up hits: two domains, a few heavy paths and a long tail, spread over tasks.
    rows = []
    for domain, heavy in (("a.example", ["/x", "/y", "/z"]), (None, ["/"])):
        for i in range(6000):
            path = rng.choice(heavy) if rng.random() < 0.45 else f"/tail/{rng.randrange(3000)}"
            rows.append((domain, path, False))
    hits = spark.createDataFrame(rows, "domain string, path string, is_bot boolean").repartition(6)
    share = 0.1
    found = {(r.domain, r.value): r.hits for r in approx.heavy_paths(hits, share).collect()}
    counts, totals = Counter((d, p) for d, p, _ in rows), Counter(d for d, _, _ in rows)
    # Fewer distinct paths than a sketch tracks: its counts are exact.
    assert found == {key: n for key, n in counts.items() if n >= share * totals[key[0]]}
    assert len(found) == 4


@pytest.mark.parametrize("name", ["totals_by_domain", "daily_visitors_by_domain", "top_paths_by_domain", "domain_league_table", "hour_histogram_by_domain"])
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    runs = []
    for parts in ("3", "17"):
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            runs.append(Counter(map(tuple, getattr(jobs, name)(spark, odd).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)
    assert runs[0] == runs[1]
