"""Shifts, gaps and forecasts of type-in traffic, on hits made up for the tests."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from tests.fixture_requests import B
from webtraffic.operators.trends import next_year_visitors, recording_gaps, stretches, traffic_shifts
from webtraffic.schema import DOMAINS, HITS

MONDAY = dt.date(2021, 1, 4)


def hits_df(spark, rows):
    """``(domain, day, visitors, is_bot)`` as one hit per visitor."""
    data = []
    for domain, day, visitors, is_bot in rows:
        ts = dt.datetime.combine(day, dt.time(9))
        data += [(i, domain, ts, day, f"{day}-{i}", "h", "/", "", B, "", is_bot, not is_bot) for i in range(visitors)]
    return spark.createDataFrame(data, HITS)


def _cost(counts, firsts):
    total = 0.0
    for a, b in zip(firsts, [*firsts[1:], len(counts)]):
        s = sum(counts[a:b])
        total += 10 - (s * math.log(s / (b - a)) if s else 0)
    return total


def test_stretches_cost_least_of_all_divisions():
    rng = random.Random(7)
    for _ in range(40):
        counts = [rng.choice([0, 0, 1, 3, 30]) * rng.randint(0, 3) for _ in range(rng.randint(8, 19))]
        places = range(4, len(counts) - 3)
        divisions = (
            [0, *cuts] for k in range(4) for cuts in combinations(places, k) if all(b - a >= 4 for a, b in zip(cuts, cuts[1:]))
        )
        found = stretches(np.array(counts))
        assert abs(_cost(counts, found) - min(_cost(counts, d) for d in divisions)) < 1e-9
        assert all(b - a >= 4 for a, b in zip(found, [*found[1:], len(counts)]))


def test_shifts_lie_at_whole_weeks_of_a_domain(spark):
    week = dt.timedelta(weeks=1)
    rows = [("a.example", MONDAY - dt.timedelta(days=3), 9, False), ("a.example", MONDAY, 1, True)]
    rows += [("a.example", MONDAY + i * week + dt.timedelta(days=i % 7), 20, False) for i in range(6, 16)]
    rows += [("b.example", MONDAY + 22 * week, 30, False), (None, MONDAY, 50, False)]
    # The newest day is a Wednesday, so its week is not whole.
    rows.append(("b.example", MONDAY + 24 * week + dt.timedelta(days=2), 1, True))
    found = sorted(map(tuple, traffic_shifts(hits_df(spark, rows)).collect()))
    assert found == [
        ("a.example", MONDAY + 6 * week, 0.0, 20.0, "began"), ("a.example", MONDAY + 16 * week, 20.0, 0.0, "stopped"),
    ]
    assert traffic_shifts(hits_df(spark, rows).limit(0)).count() == 0


def test_gaps_need_visitors_before_them(spark):
    day = [MONDAY + dt.timedelta(days=n) for n in range(10)]
    rows = [("a.example", day[0], 50, False), ("a.example", day[1], 6, True), ("a.example", day[2], 5, False)] * 2
    rows += [("a.example", day[5], 4, False), ("a.example", day[7], 1, False), ("b.example", day[9], 30, True)]
    found = sorted(map(tuple, recording_gaps(hits_df(spark, rows)).collect()))
    assert found == [("a.example", day[3], day[4], 2, 11)]
    found = sorted(map(tuple, recording_gaps(hits_df(spark, rows), 1).collect()))
    assert found[1:] == [("a.example", day[6], day[6], 1, 4), ("a.example", day[8], day[9], 2, 1)]


def test_forecast_follows_season_and_level(spark):
    """Three made-up years of visitors predict the fourth better than the last year's sum does."""
    start = dt.date(2021, 1, 1)

    def visitors(n, grows):
        return round((4 + 3 * math.sin(2 * math.pi * n / 365.25)) * (1 + grows * n / 365.25))

    rows = [("steady.example", start + dt.timedelta(days=n), visitors(n, 0), False) for n in range(1095)]
    rows += [("grows.example", start + dt.timedelta(days=n), visitors(n, 0.3), False) for n in range(1095)]
    rows += [("new.example", start + dt.timedelta(days=n), 2, False) for n in range(995, 1095)]
    rows += [("bots.example", start, 5, True)]
    names = ["steady.example", "grows.example", "new.example", "bots.example", "none.example"]
    domains = spark.createDataFrame([(i, name, None, False, None, None) for i, name in enumerate(names)], DOMAINS)
    found = {r.domain: r for r in next_year_visitors(hits_df(spark, rows), domains).collect()}
    assert found["none.example"][2:] == (None, None, None)
    assert found["bots.example"][2:] == (1095, 0, 0.0)
    assert found["new.example"].measured_days == 100 and abs(found["new.example"].next_year - 730) < 1
    for name, grows in (("steady.example", 0), ("grows.example", 0.3)):
        truth = sum(visitors(n, grows) for n in range(1095, 1460))
        assert found[name].last_year == sum(visitors(n, grows) for n in range(730, 1095))
        assert abs(found[name].next_year - truth) < 0.12 * truth
    assert found["grows.example"].next_year > found["grows.example"].last_year
