"""Physical plans: no Python on the data path, narrow recording, pushed filters."""

import contextlib
import io

import pytest

from webtraffic.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
READ_ONLY_JOBS = [
    "build_hits", "log_totals_by_domain", "totals_by_domain", "daily_visitors_by_domain",
    "hour_histogram_by_domain", "top_paths_by_domain", "top_referers", "dashboard_report",
    "non_marketplace_referrers", "domain_league_table", "parse_log_lines", "impersonating_crawlers",
    "histogram_flatness", "bot_flag_audit", "weekly_direct_visitors",
]


def test_heavy_hitters_come_from_one_scan_without_python(spark, tables_dir):
    plan = plan_of(jobs.approx_top_paths(spark, tables_dir))
    assert plan.count("Scan parquet") == 2  # once in the tree, once in its details
    assert not any(node in plan for node in PYTHON_NODES)


def test_log_reports_shuffle_few_columns(spark, tables_dir):
    plan = plan_of(jobs.log_totals_by_domain(spark, tables_dir))
    exchanged = [part.split("\n")[1] for part in plan.split(") Exchange\n")[1:]]
    assert exchanged and not any("user_agent" in row or "referer" in row for row in exchanged)


def test_reports_scan_the_hits_few_times(spark, tables_dir):
    def scans(job):
        return sum("hits.parquet" in line for line in plan_of(job(spark, tables_dir)).splitlines() if "Location" in line)

    assert scans(jobs.impersonating_crawlers) == 1
    # Referrers and paths; the other sections read visits, written from one more scan.
    assert scans(jobs.dashboard_report) == 2


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, tables_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_recording_rule_is_narrow(spark, tables_dir):
    # A small input may be spread round-robin over the cores; nothing is
    # shuffled by key.
    plan = plan_of(jobs.build_hits(spark, tables_dir))
    keyed = [line for line in plan.splitlines() if "Exchange" in line and "hashpartitioning" in line]
    assert keyed == []
    assert "BroadcastHashJoin" in plan


def test_report_filters_reach_the_scan(spark, tables_dir):
    plan = plan_of(jobs.top_referers(spark, tables_dir))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "referer" in pushed and "is_bot" in pushed
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "user_agent" not in schema and "visitor" not in schema


def test_daily_uniques_make_no_row_copies(spark, tables_dir):
    assert "Expand" not in plan_of(jobs.daily_visitors_by_domain(spark, tables_dir))


def test_top_k_limits_before_its_shuffle(spark, tables_dir):
    plan = plan_of(jobs.top_paths_by_domain(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hour_histogram_needs_no_join(spark, tables_dir):
    assert "Join" not in plan_of(jobs.hour_histogram_by_domain(spark, tables_dir))


def test_redaction_hides_the_hmac_pads(spark):
    from pyspark.sql import functions as F

    from webtraffic.functions.hashing import hmac_pads, visitor_id

    key = b"a-secret-salt-123456"
    inner, outer = hmac_pads(key)
    old = spark.conf.get("spark.sql.redaction.string.regex", None)
    spark.conf.set("spark.sql.redaction.string.regex", "(0x|X')[0-9A-F]{128}")
    try:
        df = spark.createDataFrame([("192.0.2.1",)], "ip string")
        plan = plan_of(df.select(visitor_id(key, F.col("ip"), F.current_date())))
    finally:
        if old is None:
            spark.conf.unset("spark.sql.redaction.string.regex")
        else:
            spark.conf.set("spark.sql.redaction.string.regex", old)
    assert inner.hex().upper() not in plan and outer.hex().upper() not in plan
