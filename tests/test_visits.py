"""Visits, request pace, path trees and quiet domains, on hits made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.fixture_requests import B, SALT
from webtraffic.operators.paths import path_tree
from webtraffic.operators.visits import request_pace, visit_sessions
from webtraffic.schema import DOMAINS, HITS, REQUESTS
from webtraffic.streaming import visits

T0 = dt.datetime(2024, 3, 1, 8)


def hit(seconds=0.0, path="/", domain="a.example", visitor="v", agent=B, is_bot=False, referer="", request_id=1):
    ts = T0 + dt.timedelta(seconds=seconds)
    return (request_id, domain, ts, T0.date(), visitor, "h", path, referer, agent, "", is_bot, not is_bot and referer == "")


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    rows = [
        hit(0, referer="https://r.example/"), hit(1800, "/a"), hit(1800, "/a"), hit(3600.000001, "/b"),
        hit(3600.000001, referer="x"), hit(10, domain=None, is_bot=True), hit(20, domain=None, referer="x"),
    ]
    found = visit_sessions(spark.createDataFrame(rows, HITS)).collect()
    assert sorted((str(r.domain), r.hits, r.paths, r.is_direct, (r.ended_at - r.started_at).seconds) for r in found) == [
        ("None", 1, 1, False, 0), ("a.example", 2, 2, True, 0), ("a.example", 3, 2, False, 1800),
    ]


def test_pauses_of_an_agent(spark):
    rng = random.Random(2)
    rows, pauses = [], defaultdict(list)
    for visitor in range(60):
        for agent in ("one", "two"):
            times = sorted(rng.randint(0, 900) for _ in range(rng.randint(1, 60)))
            pauses[agent] += [b - a for a, b in zip(times, times[1:])]
            rows += [hit(t, agent=agent, visitor=str(visitor), request_id=i) for i, t in enumerate(times)]
    rows += rows[:50] + [hit(0, agent="single"), hit(7, agent="single"), hit(0, agent="alone"), hit(0, agent="bot", is_bot=True)]
    found = {r.user_agent: r for r in request_pace(spark.createDataFrame(rows, HITS).repartition(4)).collect()}
    assert set(found) == {"one", "two", "single"}
    assert found["single"][1:] == (1, 7.0, 7.0, 7.0)
    for agent, all_pauses in pauses.items():
        n = found[agent].pauses
        assert n == len(all_pauses)
        for q, value in zip((0.1, 0.5, 0.9), found[agent][2:]):
            assert sum(p <= value for p in all_pauses) >= (q - 0.01) * n
            assert sum(p >= value for p in all_pauses) >= (1 - q - 0.01) * n


def _plain_tree(paths, percent):
    rows = [tuple(p for p in path.split("?")[0].split("/") if p) for path in paths]
    rows = [r for r in rows if r]
    under = Counter(r[:k] for r in rows for k in range(1, len(r) + 1))
    reported = {}
    for prefix in sorted(under, key=len, reverse=True):
        own = sum(r[: len(prefix)] == prefix and not any(r[: len(q)] == q for q in reported if len(q) > len(prefix)) for r in rows)
        if 100 * own >= percent * len(rows):
            reported[prefix] = (own, under[prefix])
    return {("/" + "/".join(prefix), *counts) for prefix, counts in reported.items()}


def test_path_tree_equals_a_plain_walk(spark):
    rng = random.Random(1)
    paths = ["/", "/?a=/b", "//", "/Shop", "/shop", "//shop?x", "/shop/", "?x", ""]
    paths += ["/" + "/".join(rng.choices("aaabbcdé", k=rng.randint(0, 6))) + rng.choice(["", "/", "?q=/z"]) for _ in range(400)]
    by_domain = {"a.example": paths, None: paths[:60], "front.example": ["/"]}
    rows = [hit(path=p, domain=d) for d, some in by_domain.items() for p in some] + [hit(path="/bot", is_bot=True)] * 90
    for percent in (5, 2):
        found = path_tree(spark.createDataFrame(rows, HITS), percent).collect()
        for domain, some in by_domain.items():
            assert {tuple(r)[1:] for r in found if r.domain == domain} == _plain_tree(some, percent)


def _requests(spark, day_visitors, start):
    """Made-up type-in requests: ``{(domain, day): visitors}``, received at once."""
    rows = []
    for (domain, day), visitors in day_visitors.items():
        for i in range(visitors):
            ts = start + dt.timedelta(days=day, seconds=i)
            rows.append((len(rows), ts, ts, domain, f"192.0.2.{i}", None, domain, "/", "", B, None))
    return spark.createDataFrame(rows, REQUESTS)


def test_a_quiet_domain_is_reported_once(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, 12)
    visitors = {("busy.example", day): 1 for day in range(80)}
    visitors |= {("quiet.example", day): 2 for day in range(10)}
    visitors |= {("back.example", day): n for day, n in {0: 13, 15: 1, 30: 5, 60: 20}.items()}
    visitors |= {("few.example", 3): 13}
    requests = _requests(spark, visitors, start)
    # A clock that stands still: received long after its time.
    stale = requests.where("domain = 'busy.example'").limit(1).withColumn("domain", F.lit("few.example"))
    requests = requests.union(stale.withColumn("received_at", F.col("ts") + F.expr("interval 30 days")))
    domains = spark.createDataFrame([], DOMAINS)
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    seen = []
    for first, last in ((0, 30), (30, 31), (31, 32), (32, 80)):
        window = (F.col("ts") >= start + dt.timedelta(days=first)) & (F.col("ts") < start + dt.timedelta(days=last))
        requests.where(window).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(REQUESTS).parquet(source)
        visits.start_spell_stream(stream, domains, SALT, out, checkpoint, available_now=True).awaitTermination()
        alerts = visits.quiet_alerts(spark.read.schema(visits.SPELLS).parquet(out)).collect()
        seen.append(sorted((r.domain, (r.last_day - start.date()).days, r.usual) for r in alerts))
    quiet, back = ("quiet.example", 9, 20), ("back.example", 15, 14)
    # The last quiet day has to end a week before the newest request.  One visitor came
    # back after 14 quiet days; those before them still count as usual.
    assert seen == [[], [], [quiet], [back, quiet]]
