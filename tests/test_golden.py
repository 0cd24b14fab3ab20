"""The hand-made request log end to end: recording rule and every report."""

import datetime as dt

import pytest

from tests.fixture_requests import SALT, domains_df, requests_df
from webtraffic.operators import ingest, reports
from webtraffic.plans.dashboard import command_line_summary

D = dt.date.fromisoformat
AS_OF = "2024-03-10"


@pytest.fixture(scope="module")
def hits(spark):
    return ingest.build_hits(requests_df(spark), domains_df(spark), SALT).cache()


def test_recording_rule_drops_only_the_report_view(hits):
    ids = sorted(r.request_id for r in hits.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14]


def test_visitor_ids_follow_hmac_of_ip_and_day(hits):
    by_id = {r.request_id: r.visitor for r in hits.collect()}
    assert by_id[1] == "2f2071c36a09d40d"
    assert by_id[6] == "e08009952649d870"
    assert by_id[7] == "dbdd589173cce5b3"
    assert by_id[14] == "52e22805052135a0"


def test_totals(hits):
    row = reports.totals(hits, AS_OF).first().asDict()
    assert row == {
        "hits": 13, "bots": 3, "direct": 6, "humans": 7,
        "first_day": D("2024-03-01"), "days": 10, "direct_per_week": 4.2,
    }


def test_daily_with_shares_and_bars(hits):
    share = {r.day: r for r in reports.daily_share_of_peak(hits, 90, ()).collect()}
    split = {r.day: r for r in reports.direct_referred_split(hits, 90, 40, ()).collect()}
    expected = {
        "2024-03-05": (1, 2, 0, 33.3, 66.7, 1, 13, 13),
        "2024-03-04": (0, 0, 2, 0.0, 0.0, 0, 0, 0),
        "2024-03-02": (1, 2, 0, 33.3, 66.7, 1, 13, 13),
        "2024-03-01": (2, 3, 1, 66.7, 100.0, 1, 27, 13),
    }
    assert set(share) == {D(d) for d in expected}
    for day, (du, u, b, dp, up, ru, dn, rn) in expected.items():
        s, p = share[D(day)], split[D(day)]
        assert (s.direct_uniques, s.uniques, s.bot_hits, s.direct_pct, s.uniques_pct) == (du, u, b, dp, up)
        assert (p.referred_uniques, p.direct_units, p.referred_units) == (ru, dn, rn)


def test_recent_days_limit_moves_the_peak(hits):
    rows = reports.daily_share_of_peak(hits, 3, ()).collect()
    assert [r.day for r in rows] == [D("2024-03-05"), D("2024-03-04"), D("2024-03-02")]
    assert (rows[0].direct_pct, rows[0].uniques_pct) == (50.0, 100.0)


def test_trusted_proxy(spark):
    hits = ingest.build_hits(requests_df(spark), domains_df(spark, behind_proxy=True), SALT)
    day = {r.day: r for r in reports.daily_visitors(hits).collect()}[D("2024-03-05")]
    assert (day.direct_uniques, day.uniques) == (2, 3)
    assert reports.totals(hits, AS_OF).first().humans == 8


def test_top_lists_in_order(hits):
    paths = [(r.value, r.hits) for r in reports.top_paths(hits, 25).collect()]
    assert paths == [("/", 6), ("/old", 2), ("/?stats=wrong", 1), ("/old?x=1", 1)]
    refs = [(r.value, r.hits) for r in reports.top_referers(hits, 25).collect()]
    assert refs == [("https://a.example/", 2), (" ", 1), ("https://b.example/", 1)]


def test_hour_histogram(hits):
    hours = [(r.hour, r.hits) for r in reports.hour_histogram(hits).orderBy("hour").collect()]
    expected = {0: 1, 8: 2, 9: 2, 12: 1, 18: 3, 23: 1}
    assert hours == [(h, expected.get(h, 0)) for h in range(24)]
    pct = {r.hour: r.hits_pct for r in reports.hourly_share_of_peak(hits, ()).collect()}
    assert (pct[0], pct[8], pct[18], pct[5]) == (33.3, 66.7, 100.0, 0.0)


def test_command_line_summary(hits):
    rows = command_line_summary(hits, "main.example", AS_OF, days=2).collect()
    assert [r.day for r in rows] == [D("2024-03-05"), D("2024-03-04")]
    assert rows[0].direct_per_week == 4.2 and rows[0].days_measured == 10
    assert command_line_summary(hits, "other.example", AS_OF).count() == 0


def test_empty_store(spark, hits):
    empty = hits.limit(0)
    row = reports.totals(empty, AS_OF).first()
    assert (row.hits, row.bots, row.direct, row.humans, row.first_day, row.days, row.direct_per_week) == (
        0, 0, 0, 0, None, 1, 0.0,
    )
    assert [r.hits for r in reports.hour_histogram(empty).collect()] == [0] * 24


def test_fill_hours_zero_fills_sparse_counts(spark):
    sparse = spark.createDataFrame([("a", 3, 5), ("a", 23, 1), ("b", 0, 2)], "domain string, hour int, hits long")
    filled = {(r.domain, r.hour): r.hits for r in reports.fill_hours(sparse, ("domain",)).collect()}
    assert len(filled) == 48
    assert (filled[("a", 3)], filled[("a", 23)], filled[("a", 4)], filled[("b", 0)], filled[("b", 1)]) == (5, 1, 0, 2, 0)


def test_report_date_defaults_to_today_in_utc(spark, hits):
    today = dt.datetime.now(dt.timezone.utc).date()
    row = reports.totals(hits).first()
    assert row.days == (today - D("2024-03-01")).days + 1


def test_runner_lists_every_job_and_prints_one(spark, data_root, capsys):
    from webtraffic.run import available_jobs, main

    registry = available_jobs()
    assert {"totals", "build_hits", "dashboard_report", "parse_log_lines"} <= set(registry)
    main(["totals", str(data_root / "sf0.001"), "--format", "show"])
    assert "direct_per_week" in capsys.readouterr().out


def test_top_values_only_for_stored_text_columns(hits):
    ranked = reports.top_values(hits, "host", 5, ("domain",), with_rank=True).collect()
    assert [(r.value, r.hits, r.rank) for r in ranked] == [("main.example", 10, 1)]
    with pytest.raises(ValueError):
        reports.top_values(hits, "visitor", 5)


def test_single_site_settings_equal_a_one_row_portfolio(spark, hits):
    from tests.fixture_requests import TOKEN

    site = ingest.SiteSettings(token=TOKEN, behind_proxy=False)
    alone = ingest.build_hits(requests_df(spark), site, SALT)
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, hits.collect()))
    proxied = ingest.build_hits(requests_df(spark), ingest.SiteSettings(TOKEN, True), SALT)
    assert reports.totals(proxied, AS_OF).first().humans == 8
    placeholder = ingest.build_hits(requests_df(spark), ingest.SiteSettings("CHANGE_ME"), SALT)
    assert placeholder.count() == 14


def test_fill_hours_sums_repeated_hours(spark):
    rows = spark.createDataFrame([("a", 3, 5), ("a", 3, 2)], "domain string, hour int, hits long")
    filled = {r.hour: r.hits for r in reports.fill_hours(rows, ("domain",)).collect()}
    assert filled[3] == 7 and sum(filled.values()) == 7


def test_runner_writes_parquet_and_csv(spark, data_root, tmp_path):
    from webtraffic.run import main

    tables = str(data_root / "sf0.001")
    main(["totals_by_domain", tables, str(tmp_path / "p"), "--format", "parquet"])
    main(["totals_by_domain", tables, str(tmp_path / "c"), "--format", "csv"])
    expected = reports.totals(spark.read.parquet(f"{tables}/hits.parquet"), "2025-03-31", ("domain",)).count()
    assert spark.read.parquet(str(tmp_path / "p")).count() == expected
    assert spark.read.option("header", True).csv(str(tmp_path / "c")).count() == expected
