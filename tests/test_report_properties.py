"""Reports against plain-Python versions on random small hit tables."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from webtraffic.operators import reports
from webtraffic.schema import HITS

AS_OF = dt.date(2025, 1, 20)
BASE = dt.datetime(2025, 1, 1)

# Made-up hits: few domains (one null), visitors, days, paths and referrers,
# so repeats, ties and bot-only groups are common.
hit_rows = st.lists(
    st.tuples(
        st.sampled_from(["a.example", "b.example", None]),
        st.sampled_from(["v1", "v2", "v3", "v4"]),
        st.integers(0, 9),
        st.integers(0, 23),
        st.sampled_from(["/", "/a", "/b", "/a?x=1"]),
        st.sampled_from(["", "", " ", "https://r.example/"]),
        st.booleans(),
    ),
    min_size=0,
    max_size=40,
)


def to_df(spark, rows):
    data = []
    for i, (domain, v, day, hour, path, ref, bot) in enumerate(rows):
        ts = BASE + dt.timedelta(days=day, hours=hour, seconds=i % 60)
        direct = (not bot) and ref == ""
        data.append((i, domain, ts, ts.date(), f"{v}-{day}", "h", path, ref, "ua", "", bot, direct))
    return spark.createDataFrame(data, HITS)


def python_daily(rows):
    out = defaultdict(lambda: [set(), set(), 0])
    for domain, v, day, hour, path, ref, bot in rows:
        key = (domain, (BASE + dt.timedelta(days=day)).date())
        visitor = f"{v}-{day}"
        if bot:
            out[key][2] += 1
        else:
            out[key][1].add(visitor)
            if ref == "":
                out[key][0].add(visitor)
    return {k: (len(d), len(u), b) for k, (d, u, b) in out.items()}


@settings(max_examples=12, deadline=None)
@given(hit_rows)
def test_totals_daily_and_hours(spark, rows):
    df = to_df(spark, rows)
    per = defaultdict(list)
    for r in rows:
        per[r[0]].append(r)
    got = {r.domain: r for r in reports.totals(df, AS_OF, ("domain",)).collect()}
    assert set(got) == set(per)
    for domain, rs in per.items():
        direct = sum(1 for r in rs if not r[6] and r[5] == "")
        first = min((BASE + dt.timedelta(days=r[2])).date() for r in rs)
        days = max(1, (AS_OF - first).days + 1)
        g = got[domain]
        assert (g.hits, g.bots, g.direct) == (len(rs), sum(r[6] for r in rs), direct)
        assert g.humans == len({f"{r[1]}-{r[2]}" for r in rs if not r[6]})
        assert g.days == days and g.direct_per_week == ((140 * direct + days) // (2 * days)) / 10
    daily = {(r.domain, r.day): (r.direct_uniques, r.uniques, r.bot_hits) for r in reports.daily_visitors(df, ("domain",)).collect()}
    assert daily == python_daily(rows)
    hours = {(r.domain, r.hour): r.hits for r in reports.hour_histogram(df, ("domain",)).collect()}
    want = {(d, h): 0 for d in per for h in range(24)}
    for domain, v, day, hour, path, ref, bot in rows:
        if not bot:
            want[(domain, hour)] += 1
    assert hours == want


@settings(max_examples=12, deadline=None)
@given(hit_rows, st.integers(1, 3))
def test_top_values_and_recent_days(spark, rows, limit):
    df = to_df(spark, rows)
    got = {}
    for r in reports.top_values(df, "path", limit, ("domain",), with_rank=True).collect():
        got[(r.domain, r["rank"])] = (r.value, r.hits)
    want = {}
    counts = defaultdict(Counter)
    for domain, v, day, hour, path, ref, bot in rows:
        if not bot:
            counts[domain][path] += 1
    for domain, c in counts.items():
        ordered = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        for rank, (value, n) in enumerate(ordered[:limit], start=1):
            want[(domain, rank)] = (value, n)
    assert got == want

    daily = python_daily(rows)
    recent = reports.daily_share_of_peak(df, limit, ("domain",)).collect()
    by_domain = defaultdict(list)
    for (domain, day), figures in daily.items():
        by_domain[domain].append((day, figures))
    expected = {}
    for domain, days in by_domain.items():
        kept = sorted(days, reverse=True)[:limit]
        peak = max(1, max(f[1] for _, f in kept))
        for day, (du, u, b) in kept:
            expected[(domain, day)] = (du, u, b, ((2000 * du + peak) // (2 * peak)) / 10, ((2000 * u + peak) // (2 * peak)) / 10)
    assert {(r.domain, r.day): (r.direct_uniques, r.uniques, r.bot_hits, r.direct_pct, r.uniques_pct) for r in recent} == expected
