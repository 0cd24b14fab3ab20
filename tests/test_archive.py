"""Old hits replaced by counts, and listings corrected under today's bot rule."""

import datetime as dt

import pytest

from tests.sql_compare import rows_of
from webtraffic.operators import audit, reports
from webtraffic.plans import jobs
from webtraffic.sources.tables import read_hits

BROWSER = "Mozilla/5.0 (X11; Linux x86_64)"


def expected_report(spark, tables_dir):
    """The dashboard from all hits, with the people of single days added up."""
    rows = [tuple(r) for r in jobs.dashboard_report(spark, tables_dir).collect() if r.metric != "humans"]
    daily = jobs.daily_visitors_by_domain(spark, tables_dir).groupBy("domain").sum("uniques").collect()
    return rows_of(rows + [("totals", domain, None, "humans", float(n)) for domain, n in daily])


@pytest.fixture(scope="module")
def tables_dir(spark, data_root, tmp_path_factory):
    """Hits of some weeks, odd ones included, since a store writes at least one file a day."""
    folder = str(tmp_path_factory.mktemp("tables"))
    hits = [read_hits(spark, str(data_root / tables / "hits.parquet")) for tables in ("odd", "sf0.01")]
    some = hits[0].unionByName(hits[1]).where("day is null or day between '2024-12-15' and '2025-01-31'")
    some.write.parquet(f"{folder}/hits.parquet")
    return folder


def test_archived_store_gives_the_same_dashboard(spark, tables_dir, tmp_path):
    want = expected_report(spark, tables_dir)
    days = sorted(r.day for r in read_hits(spark, f"{tables_dir}/hits.parquet").select("day").distinct().collect() if r.day)
    assert len(days) > 8
    middle = days[len(days) // 2].isoformat()
    for cutoff in ("1900-01-01", middle, "2100-01-01"):
        assert rows_of(jobs.archive_old_hits(spark, tables_dir, cutoff).collect()) == want

    # First up to one day, later up to another.
    first, later = tmp_path / "first", tmp_path / "later"
    jobs.archive_old_hits(
        spark, tables_dir, days[len(days) // 4].isoformat(), archive_path=f"{first}/archive", out_path=f"{first}/hits.parquet"
    )
    twice = jobs.archive_old_hits(
        spark, str(first), middle, archive_path=f"{later}/archive", out_path=f"{later}/hits.parquet", earlier=f"{first}/archive"
    )
    assert rows_of(twice.collect()) == want
    left = read_hits(spark, f"{later}/hits.parquet")
    assert left.where(left.day < middle).isEmpty()
    columns = {c for p in (later / "archive").iterdir() for c in spark.read.parquet(str(p)).columns}
    assert not columns & {"visitor", "user_agent", "ts", "request_id"}


def test_corrections_name_what_differs_between_both_exports(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    export = {(r[0], r[1]): tuple(r)[2:] for r in jobs.daily_export(spark, tables_dir).collect() if r.domain is not None}
    restated = reports.daily_export(audit.restated_hits(read_hits(spark, f"{tables_dir}/hits.parquet"))).collect()
    want = {k: (*export[k], *tuple(r)[2:]) for r in restated if (k := (r[0], r[1])) in export and export[k] != tuple(r)[2:]}
    got = {(r[0], r[1]): (r[2], r[4], r[6], r[3], r[5], r[7]) for r in jobs.correct_listings(spark, tables_dir).collect()}
    assert got == want and got
