"""Runnable jobs: each takes a session and a folder of ``<table>.parquet`` tables.

A job reads the tables it needs with their fixed schemas, applies the
operators of this package and returns the result as a DataFrame.  Jobs that
leave tables behind (quarantine, hit store, CSV files) write them where the
caller says, or else to a new folder in the session's checkpoint folder, and return what they wrote,
read back.  Salt, report date and domain come from session settings when they
are not passed (see ``settings``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtraffic.operators import approx, archive, audit, ingest, paths, portfolio, reports, trends, visits
from webtraffic.plans import dashboard, settings
from webtraffic.schema import EXPORT_DAYS
from webtraffic.session import new_work_dir, staged
from webtraffic.sources import export, site_tables, store
from webtraffic.sources.log_lines import dedupe_log_lines as keep_first_lines
from webtraffic.sources.log_lines import parse_log_lines as parse_lines
from webtraffic.sources import tables
from webtraffic.streaming import dashboard as live
from webtraffic.streaming import requests as streams
from webtraffic.sources.tables import (
    read_domains,
    read_hits,
    read_log_lines,
    read_marketplaces,
    table_path,
)

BY_DOMAIN = ("domain",)
# Single hits are kept for this long before counts replace them.
KEEP_DAYS = 365


def _hits(spark, d):
    return read_hits(spark, table_path(d, "hits"))


def _requests(spark, d):
    return tables.read_requests(spark, table_path(d, "requests"))


def _domains(spark, d):
    return read_domains(spark, table_path(d, "domains"))


def _ingested(spark, d, salt) -> DataFrame:
    """What reports need of the request log's hits, one row per request id.

    Repeated log lines are exact copies, so their hits are too.  Removing them
    after the recording rule shuffles these few columns instead of whole requests.
    """
    hits = ingest.build_hits(_requests(spark, d), _domains(spark, d), settings.salt(spark, salt))
    return hits.select("request_id", "domain", "day", "visitor", "is_bot", "is_direct").distinct()


def _single_domain(spark, d) -> str:
    chosen = spark.conf.get("spark.webtraffic.domain", None)
    if chosen is not None:
        return chosen
    first = _domains(spark, d).orderBy("domain_id").select("domain").limit(1).collect()
    return first[0]["domain"] if first else ""


# ---------------------------------------------------------------- request log


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log in the fixed request schema."""
    return _requests(spark, tables_dir)


def split_invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its ``valid`` flag; invalid rows also go to quarantine."""
    requests = _requests(spark, tables_dir)
    _, invalid = ingest.split_invalid(requests)
    store.write_quarantine(invalid, new_work_dir(spark, "quarantine-requests"))
    return ingest.split_invalid_requests(requests)


def dedupe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id."""
    return ingest.dedupe_requests(_requests(spark, tables_dir))


def exclude_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log without the owners' report views."""
    return ingest.exclude_report_requests(_requests(spark, tables_dir), _domains(spark, tables_dir))


def default_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request headers with the recording rule's defaults filled in."""
    d = ingest.default_fields(_requests(spark, tables_dir))
    return d.select(
        "request_id", "ts", "remote_addr", "cf_connecting_ip", "host",
        "request_uri", "referer", "user_agent", "accept_language",
    )


def resolve_client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's client address under its domain's proxy trust."""
    return ingest.resolve_client_ip(_requests(spark, tables_dir), _domains(spark, tables_dir))


def utc_day_and_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-second time, UTC day and hour of each request with a time."""
    return ingest.utc_day_and_second(_requests(spark, tables_dir))


def classify_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bot flag of every request."""
    return ingest.classify_bots(_requests(spark, tables_dir)).select("request_id", "user_agent", "is_bot")


def flag_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot and direct flags of every request."""
    return ingest.flag_direct(_requests(spark, tables_dir)).select("request_id", "is_bot", "is_direct")


def pseudonymize_visitors(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Day and visitor pseudonym of every request with a time."""
    return ingest.pseudonymize_visitors(
        _requests(spark, tables_dir), _domains(spark, tables_dir), settings.salt(spark, salt)
    )


def truncate_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored header values cut to their byte caps."""
    return ingest.truncate_fields(_requests(spark, tables_dir))


def build_hits(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """One hit per request row with a time that is not a report view."""
    requests = _requests(spark, tables_dir)
    return ingest.build_hits(requests, _domains(spark, tables_dir), settings.salt(spark, salt))


def ingest_request_log(
    spark: SparkSession,
    tables_dir: str,
    salt: str | None = None,
    store_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Record the request log: quarantine, de-duplicate, build and add hits.

    Hits whose request id ``store_path`` already holds are not added again, so
    logs accumulate there over many runs.  Rows without a time are appended to
    ``quarantine_path``.  The salt is checked before anything is written.
    Returns the whole store.
    """
    requests = _requests(spark, tables_dir)
    # Copies of a request give equal hits, which a merge tells apart by their ids once they are written.
    build = ingest.ingest_hits if store_path is None else ingest.build_hits
    hits = build(requests, _domains(spark, tables_dir), settings.salt(spark, salt))
    _, invalid = ingest.split_invalid(requests)
    store.write_quarantine(invalid, quarantine_path or new_work_dir(spark, "quarantine-requests"))
    if store_path is None:
        store_path = new_work_dir(spark, "hit-store")
        store.append_hits(hits, store_path)
    else:
        store.merge_hits(spark, store_path, store.without_copies(staged(hits, "new-hits")), written=True)
    return read_hits(spark, store_path)


def log_totals_by_domain(
    spark: SparkSession, tables_dir: str, salt: str | None = None, as_of: str | None = None
) -> DataFrame:
    """Headline totals per domain label straight from the request log."""
    return reports.totals(_ingested(spark, tables_dir, salt), settings.as_of(spark, as_of), BY_DOMAIN)


def log_daily_export(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Export rows per domain label straight from the request log."""
    return reports.daily_export(_ingested(spark, tables_dir, salt), BY_DOMAIN, EXPORT_DAYS)


# ------------------------------------------------------------ collector lines


def parse_log_lines(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Request rows of the well-formed collector lines; the rest go to quarantine."""
    good, bad = parse_lines(read_log_lines(spark, table_path(tables_dir, "log_lines")))
    store.write_quarantine(bad, quarantine_path or new_work_dir(spark, "quarantine-lines"))
    return good


def dedupe_log_lines(
    spark: SparkSession, tables_dir: str, quarantine_path: str | None = None, table: str = "mirrored_lines"
) -> DataFrame:
    """One parsed line per request from collectors that ship the same requests; broken lines go to quarantine."""
    kept, bad = keep_first_lines(read_log_lines(spark, table_path(tables_dir, table)))
    store.write_quarantine(bad, quarantine_path or new_work_dir(spark, "quarantine-lines"))
    return kept


def ingest_json_log_lines(
    spark: SparkSession,
    tables_dir: str,
    salt: str | None = None,
    store_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Hits built from well-formed collector lines, appended to a hit store.

    Lines are parsed once for the quarantine and once for the hits, so no
    client address is written except in rejected lines.
    """
    salt = settings.salt(spark, salt)
    good, bad = parse_lines(read_log_lines(spark, table_path(tables_dir, "log_lines")))
    store.write_quarantine(bad, quarantine_path or new_work_dir(spark, "quarantine-lines"))
    hits = staged(ingest.build_hits(good, _domains(spark, tables_dir), salt, carry=("line_id",)), "line-hits")
    store.append_hits(hits, store_path or new_work_dir(spark, "hit-store"))
    return hits


# ---------------------------------------------------------------- hit-store upkeep


def stream_request_log(
    spark: SparkSession,
    tables_dir: str,
    store_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    salt: str | None = None,
) -> DataFrame:
    """Record request files that arrived since the last run into a hit store; returns the store."""
    arriving = streams.read_request_stream(spark, table_path(tables_dir, "requests"))
    queries = streams.start_hit_stream(
        arriving, _domains(spark, tables_dir), settings.salt(spark, salt), store_path, quarantine_path,
        checkpoint_path, available_now=True,
    )
    for query in queries:
        query.awaitTermination()
    return read_hits(spark, store_path)


def live_dashboard(
    spark: SparkSession,
    tables_dir: str,
    store_path: str,
    quarantine_path: str,
    figures_path: str,
    checkpoint_path: str,
    salt: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Record request files that arrived since the last run and bring every dashboard figure up to date with them."""
    as_of = settings.as_of(spark, as_of)
    arriving = streams.read_request_stream(spark, table_path(tables_dir, "requests"))
    queries = live.start_live_dashboard(
        arriving, _domains(spark, tables_dir), settings.salt(spark, salt), store_path, quarantine_path,
        figures_path, checkpoint_path, available_now=True,
    )
    for query in queries:
        query.awaitTermination()
    return live.live_dashboard(spark, figures_path, as_of)


def import_site_tables(
    spark: SparkSession, tables_dir: str, delivery_path: str, store_path: str, format: str = "json"
) -> DataFrame:
    """Add delivered hit tables of single-domain installations to a portfolio store; returns the rows added."""
    return site_tables.import_site_tables(spark, delivery_path, _domains(spark, tables_dir), store_path, format)


def erase_domain_hits(spark: SparkSession, tables_dir: str, domain: str, out_path: str) -> DataFrame:
    """Write the hit store without one domain's rows to ``out_path``."""
    return store.erase_domain(spark, table_path(tables_dir, "hits"), domain, out_path)


def compact_hit_store(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The hit store rewritten with few files per day, as a new version at ``out_path``."""
    return store.compact(spark, table_path(tables_dir, "hits"), out_path or new_work_dir(spark, "hit-store"))


def restate_hit_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The hit store under today's bot rule and without doubled batches, as a new version at ``out_path``."""
    return store.write_version(audit.restated_hits(_hits(spark, tables_dir)), out_path or new_work_dir(spark, "hit-store"))


def archive_old_hits(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str | None = None,
    as_of: str | None = None,
    archive_path: str | None = None,
    out_path: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Every dashboard figure after counts replaced the hits of days before ``cutoff``, by default a year back."""
    as_of = settings.as_of(spark, as_of)
    before = dt.date.fromisoformat(cutoff) if cutoff else as_of - dt.timedelta(days=KEEP_DAYS)
    archived, remaining = store.archive_hits(
        spark, table_path(tables_dir, "hits"), before,
        archive_path or new_work_dir(spark, "hit-archive"), out_path or new_work_dir(spark, "hit-store"), earlier,
    )
    counts = archive.combined(archived, archive.counted(remaining))
    return dashboard.melted(archive.archive_report(counts, as_of))


def correct_listings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Published daily figures that today's bot rule changes; each changed domain gets a corrected CSV in ``path``."""
    hits = _hits(spark, tables_dir).where("domain is not null")
    corrected = staged(reports.daily_export(audit.restated_hits(hits), BY_DOMAIN, EXPORT_DAYS), "corrected-export")
    changes = audit.listing_changes(reports.daily_export(hits, BY_DOMAIN, EXPORT_DAYS), corrected)
    changes = staged(changes, "listing-changes")
    if not changes.isEmpty():
        changed = changes.select("domain").distinct()
        export.write_daily_csv(corrected.join(changed, "domain", "left_semi"), path or new_work_dir(spark, "corrected-listings"))
    return changes


def record_and_report(
    spark: SparkSession,
    tables_dir: str,
    store_path: str,
    quarantine_path: str,
    salt: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Record new requests into a growing hit store, then report every domain's headline figures from it."""
    as_of = settings.as_of(spark, as_of)
    return reports.totals(ingest_request_log(spark, tables_dir, salt, store_path, quarantine_path), as_of, BY_DOMAIN)


def lost_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per domain and day that the hit store never recorded."""
    return audit.lost_requests(_requests(spark, tables_dir), _domains(spark, tables_dir), _hits(spark, tables_dir))


def refresh_daily_table(
    spark: SparkSession, tables_dir: str, daily_path: str, out_path: str, salt: str | None = None
) -> DataFrame:
    """Merge the request log into the hit store and bring a daily table up to date, written to ``out_path``."""
    hits_path = table_path(tables_dir, "hits")
    new_hits = ingest.ingest_hits(_requests(spark, tables_dir), _domains(spark, tables_dir), settings.salt(spark, salt))
    fresh = store.merge_hits(spark, hits_path, new_hits)
    store.refresh_daily(_hits(spark, tables_dir), spark.read.parquet(daily_path), fresh).write.parquet(out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- portfolio


def validate_domain_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each portfolio domain's report token is usable."""
    return ingest.validate_domain_config(_domains(spark, tables_dir))


def domain_league_table(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Portfolio domains ranked by direct hits per week."""
    return portfolio.domain_league_table(_hits(spark, tables_dir), _domains(spark, tables_dir), settings.as_of(spark, as_of))


def renewal_review(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Whether type-in traffic of each portfolio domain grows or fades from year to year."""
    return portfolio.renewal_review(_hits(spark, tables_dir), _domains(spark, tables_dir), settings.as_of(spark, as_of))


def quiet_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio domains that no human has reached."""
    return portfolio.quiet_domains(_hits(spark, tables_dir), _domains(spark, tables_dir))


def deep_link_domains(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Busy domains whose visitors ask for paths beyond the root."""
    return portfolio.deep_link_domains(_hits(spark, tables_dir), settings.as_of(spark, as_of))


def non_marketplace_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human referrers per domain that are not marketplaces or their subdomains."""
    markets = read_marketplaces(spark, table_path(tables_dir, "marketplaces"))
    return portfolio.non_marketplace_referrers(_hits(spark, tables_dir), markets)


# ---------------------------------------------------------------- hit store


def read_hits_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole hit store."""
    return _hits(spark, tables_dir)


def human_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hits not flagged as bots."""
    return reports.human_hits(_hits(spark, tables_dir))


def traffic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, bots, direct hits, human visitor-days and first day of the store."""
    return reports.traffic_counts(_hits(spark, tables_dir))


def measurement_span(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """First day and days measured per domain."""
    return reports.measurement_span(_hits(spark, tables_dir), settings.as_of(spark, as_of), BY_DOMAIN)


def totals(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The headline record over the whole store."""
    return reports.totals(_hits(spark, tables_dir), settings.as_of(spark, as_of))


def totals_by_domain(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The headline record of every domain."""
    return reports.totals(_hits(spark, tables_dir), settings.as_of(spark, as_of), BY_DOMAIN)


def daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily direct uniques, uniques and bot hits over the whole store."""
    return reports.daily_visitors(_hits(spark, tables_dir))


def daily_visitors_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures of every domain."""
    return reports.daily_visitors(_hits(spark, tables_dir), BY_DOMAIN)


def hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-bot hits per UTC hour over the whole store."""
    return reports.hour_histogram(_hits(spark, tables_dir))


def hour_histogram_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24-hour histogram of every domain, bot-only domains included."""
    return reports.hour_histogram(_hits(spark, tables_dir), BY_DOMAIN)


def hourly_share_of_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour as a percentage of the domain's busiest hour."""
    return reports.hourly_share_of_peak(_hits(spark, tables_dir), BY_DOMAIN)


def recent_days(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Each domain's newest days with data."""
    return reports.recent_days(reports.daily_visitors(_hits(spark, tables_dir), BY_DOMAIN), days, BY_DOMAIN)


def daily_share_of_peak(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Recent days scaled against each domain's peak day."""
    return reports.daily_share_of_peak(_hits(spark, tables_dir), days, BY_DOMAIN)


def direct_referred_split(spark: SparkSession, tables_dir: str, days: int = 14, width: int = 40) -> DataFrame:
    """Recent days split into direct and referred bar units."""
    return reports.direct_referred_split(_hits(spark, tables_dir), days, width, BY_DOMAIN)


def top_values(spark: SparkSession, tables_dir: str, column: str = "path", limit: int = 25) -> DataFrame:
    """Most requested paths per domain, ranked."""
    return reports.top_values(_hits(spark, tables_dir), column, limit, BY_DOMAIN, with_rank=True)


def top_referers(spark: SparkSession, tables_dir: str, limit: int = 25) -> DataFrame:
    """The ``limit`` most frequent non-empty referrers over the whole store."""
    return reports.top_referers(_hits(spark, tables_dir), limit)


def top_referers_by_domain(spark: SparkSession, tables_dir: str, limit: int = 25) -> DataFrame:
    """The ``limit`` most frequent non-empty referrers of every domain."""
    return reports.top_referers(_hits(spark, tables_dir), limit, BY_DOMAIN)


def top_paths(spark: SparkSession, tables_dir: str, limit: int = 25) -> DataFrame:
    """The ``limit`` most requested paths over the whole store."""
    return reports.top_paths(_hits(spark, tables_dir), limit)


def top_paths_by_domain(spark: SparkSession, tables_dir: str, limit: int = 25) -> DataFrame:
    """The ``limit`` most requested paths of every domain."""
    return reports.top_paths(_hits(spark, tables_dir), limit, BY_DOMAIN)


def deep_paths(spark: SparkSession, tables_dir: str, limit: int = 25) -> DataFrame:
    """The ``limit`` most requested paths other than the root, per domain."""
    return reports.deep_paths(_hits(spark, tables_dir), limit, BY_DOMAIN)


def daily_export(spark: SparkSession, tables_dir: str, days: int = EXPORT_DAYS) -> DataFrame:
    """Export rows: each domain's newest days, oldest first."""
    return reports.daily_export(_hits(spark, tables_dir), BY_DOMAIN, days)


def export_daily_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write one CSV per domain and return the rows read back from the files."""
    path = path or new_work_dir(spark, "daily-export")
    export.write_daily_csv(reports.daily_export(_hits(spark, tables_dir), BY_DOMAIN, EXPORT_DAYS), path)
    return export.read_daily_csv(spark, path)


def weekly_direct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct and human visitor-days per domain and week."""
    return reports.weekly_direct_visitors(_hits(spark, tables_dir), BY_DOMAIN)


def dashboard_report(spark: SparkSession, tables_dir: str, as_of: str | None = None, days: int = 90, top: int = 25) -> DataFrame:
    """Every dashboard figure of every domain."""
    return dashboard.dashboard_report(_hits(spark, tables_dir), settings.as_of(spark, as_of), days, top)


def command_line_summary(spark: SparkSession, tables_dir: str, as_of: str | None = None, domain: str | None = None, days: int = 14, width: int = 40) -> DataFrame:
    """The command-line summary of one domain."""
    domain = _single_domain(spark, tables_dir) if domain is None else domain
    return dashboard.command_line_summary(_hits(spark, tables_dir), domain, settings.as_of(spark, as_of), days, width)


def bot_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hits whose bot flag disagrees with today's rule."""
    return audit.bot_flag_audit(_hits(spark, tables_dir))


def approx_humans_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, bots and estimated human visitor-days per domain."""
    return approx.approx_humans(_hits(spark, tables_dir), BY_DOMAIN)


def approx_daily_uniques_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily direct and human uniques per domain."""
    return approx.approx_daily_uniques(_hits(spark, tables_dir), BY_DOMAIN)


def approx_top_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent paths per domain from bounded sketches."""
    return approx.heavy_paths(_hits(spark, tables_dir))


def histogram_flatness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each domain's human hour-of-day histogram is flat."""
    return audit.histogram_flatness(_hits(spark, tables_dir), BY_DOMAIN)


def traffic_band(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Each domain's interpretation band after its measurement span."""
    return portfolio.traffic_band(_hits(spark, tables_dir), settings.as_of(spark, as_of), BY_DOMAIN)


def impersonating_crawlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor-days with a browser agent that behave like crawlers."""
    return audit.impersonating_crawlers(_hits(spark, tables_dir))


def top_referer_hosts(spark: SparkSession, tables_dir: str, limit: int = 25) -> DataFrame:
    """The ``limit`` most frequent referrer hosts among human hits of every domain."""
    return reports.top_referer_hosts(_hits(spark, tables_dir), limit, BY_DOMAIN)


def visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's hits of a day grouped into visits."""
    return visits.visit_sessions(_hits(spark, tables_dir))


def request_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of the seconds between requests, per browser user agent."""
    return visits.request_pace(_hits(spark, tables_dir))


def shared_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of domains that the same people typed in on the same day."""
    return visits.shared_visitors(_hits(spark, tables_dir))


def path_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path prefixes that show a former site's structure, per domain."""
    return paths.path_tree(_hits(spark, tables_dir))


def traffic_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weeks in which each domain's type-in traffic changed for good."""
    return trends.traffic_shifts(_hits(spark, tables_dir))


def recording_gaps(spark: SparkSession, tables_dir: str, min_visitors: int = 10) -> DataFrame:
    """Stretches without any hit on domains that had visitors before."""
    return trends.recording_gaps(_hits(spark, tables_dir), min_visitors)


def next_year_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected type-in visitors of each portfolio domain in the next renewal year."""
    return trends.next_year_visitors(_hits(spark, tables_dir), _domains(spark, tables_dir))
