"""Flatness and crawler detection against plain-Python versions on made-up hits."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from webtraffic.operators import audit
from webtraffic.schema import HITS

DAY = dt.date(2025, 3, 3)


def hit(domain, visitor, when, path="/", bot=False):
    return (1, domain, when, when.date(), visitor, "h", path, "", "Mozilla/5.0", "", bot, not bot)


@pytest.fixture(scope="module")
def made_up_hits(spark):
    """Made-up hits: an evenly spread crawler-like domain, a daytime domain,
    a tiny domain, a null domain, bots, and visitors that trip each signal."""
    rng = random.Random(11)
    base = dt.datetime(2025, 3, 3)
    rows = []
    for i in range(24 * 20):
        rows.append(hit("even.example", f"e{i % 40:015d}", base + dt.timedelta(minutes=3 * i)))
    for i in range(300):
        hour = rng.choice([9, 10, 11, 14, 15, 20])
        rows.append(hit("day.example", f"d{i % 25:015d}", base + dt.timedelta(hours=hour, minutes=rng.randrange(60))))
    rows.append(hit("tiny.example", "t" * 16, base + dt.timedelta(hours=3)))
    rows.append(hit(None, "n" * 16, base + dt.timedelta(hours=5)))
    rows += [hit("day.example", "b" * 16, base + dt.timedelta(hours=h), bot=True) for h in range(24)]
    for k, d in enumerate(["a.example", "b.example", "c.example"]):
        rows.append(hit(d, "spread0000000000", base + dt.timedelta(hours=k)))
    rows.append(hit("a.example", "probe00000000000", base + dt.timedelta(hours=1), path="/.env"))
    rows += [hit("a.example", "burst00000000000", base + dt.timedelta(hours=2, seconds=s)) for s in range(0, 50, 2)]
    return spark.createDataFrame(rows, HITS), rows


def test_flatness_matches_python(made_up_hits):
    df, rows = made_up_hits
    hours = defaultdict(lambda: [0] * 24)
    for r in rows:
        hours[r[1]][r[2].hour] += 0 if r[10] else 1
    got = {r.domain: r for r in audit.histogram_flatness(df).collect()}
    assert set(got) == set(hours)
    for domain, counts in hours.items():
        total = sum(counts)
        r = got[domain]
        assert r.human_hits == total and r.active_hours == sum(c > 0 for c in counts)
        if total == 0:
            assert r.chi_square is None and r.flat is None
            continue
        e = total / 24
        chi = sum((c - e) ** 2 / e for c in counts)
        ent = -sum(c / total * math.log(c / total) for c in counts if c) / math.log(24)
        assert r.chi_square == pytest.approx(chi) and r.entropy_ratio == pytest.approx(ent)
        assert r.peak_hour_share == pytest.approx(max(counts) / total)
        assert r.flat == (None if total < 48 else chi < audit.CHI_SQUARE_23_AT_5_PERCENT)
    assert got["even.example"].flat is True and got["day.example"].flat is False


def test_crawler_signals_match_python(made_up_hits):
    df, rows = made_up_hits
    per = defaultdict(lambda: {"hits": 0, "domains": set(), "paths": set(), "hours": set(), "probe": 0, "minutes": Counter()})
    for r in rows:
        if r[10]:
            continue
        f = per[(r[4], r[3])]
        f["hits"] += 1
        if r[1] is not None:
            f["domains"].add(r[1])
        f["paths"].add(r[6])
        f["hours"].add(r[2].hour)
        f["probe"] += r[6] in audit.PROBE_PATHS
        f["minutes"][r[2].replace(second=0)] += 1
    expected = {}
    for key, f in per.items():
        reasons = [
            name
            for name, hit_it in (
                ("many_domains", len(f["domains"]) >= audit.MANY_DOMAINS),
                ("around_the_clock", len(f["hours"]) >= audit.AROUND_THE_CLOCK_HOURS),
                ("probe_paths", f["probe"] > 0),
                ("burst", max(f["minutes"].values()) >= audit.BURST_PER_MINUTE),
            )
            if hit_it
        ]
        if reasons:
            expected[key] = reasons
    got = {(r.visitor, r.day): list(r.reasons) for r in audit.impersonating_crawlers(df).collect()}
    assert got == expected
    assert got[("spread0000000000", DAY)] == ["many_domains"]
    assert got[("probe00000000000", DAY)] == ["probe_paths"]
    assert got[("burst00000000000", DAY)] == ["burst"]
