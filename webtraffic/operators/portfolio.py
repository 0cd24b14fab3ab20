"""Portfolio-level views: which domains to keep, research, price or drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.functions.rounding import rate_per_week
from webtraffic.functions.text import dot_suffixes, referer_host
from webtraffic.operators.ranking import global_row_number
from webtraffic.operators.reports import as_of_day, daily_visitors, days_measured, human_hits, totals
from webtraffic.operators.joins import lookup_join

YEAR_DAYS = 365


def domain_league_table(hits: DataFrame, domains: DataFrame, as_of=None) -> DataFrame:
    """Every portfolio domain ranked by direct hits per week.

    Hits whose domain is null or not in the portfolio are ignored; a domain
    without hits has zero counts, one day measured and a rate of 0.0.  Ranks
    start at 1 with no gaps or shared ranks (ties by domain ascending).
    """
    per_domain = totals(hits.where(F.col("domain").isNotNull()), as_of, by=("domain",))
    table = domains.select("domain_id", "domain").join(per_domain, "domain", "left")
    days = F.coalesce(F.col("days"), days_measured(F.lit(None).cast("date"), as_of))
    filled = table.select(
        "domain_id",
        "domain",
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("direct", F.lit(0)).alias("direct"),
        F.coalesce("humans", F.lit(0)).alias("humans"),
        "first_day",
        days.alias("days"),
        F.coalesce("direct_per_week", F.lit(0.0)).alias("direct_per_week"),
    )
    return global_row_number(filled, [F.desc("direct_per_week"), F.asc("domain")])


def quiet_domains(hits: DataFrame, domains: DataFrame) -> DataFrame:
    """Portfolio domains that no human has reached, with their hit and bot counts."""
    per_domain = hits.groupBy("domain").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("is_bot")).alias("bots"),
        F.count_if(~F.col("is_bot")).alias("_human_hits"),
    )
    table = domains.select("domain_id", "domain").join(per_domain, "domain", "left")
    return table.where(F.coalesce("_human_hits", F.lit(0)) == 0).select(
        "domain_id",
        "domain",
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("bots", F.lit(0)).alias("bots"),
    )


def deep_link_domains(hits: DataFrame, as_of=None, min_rate: float = 10.0) -> DataFrame:
    """Domains with at least ``min_rate`` direct hits per week and human deep-path hits."""
    deep = ~F.col("is_bot") & (F.col("path") != "/")
    per_domain = hits.groupBy("domain").agg(
        F.count_if(F.col("is_direct")).alias("_direct"),
        F.min("day").alias("_first_day"),
        F.count_if(deep).alias("deep_hits"),
        F.count_distinct(F.when(deep, F.col("path"))).alias("deep_paths"),
    )
    rate = rate_per_week(F.col("_direct"), days_measured(F.col("_first_day"), as_of))
    return (
        per_domain.withColumn("direct_per_week", rate)
        .where((F.col("direct_per_week") >= min_rate) & (F.col("deep_hits") > 0))
        .select("domain", "direct_per_week", "deep_hits", "deep_paths")
    )


def non_marketplace_referrers(hits: DataFrame, marketplaces: DataFrame, by=("domain",)) -> DataFrame:
    """Human referrers per domain whose host is not a marketplace, broker, parker or registrar.

    A host matches a listed host when it equals it or is a subdomain of it.
    Rows are counted per exact referrer first, so the host test runs once per
    distinct referrer.  Each referrer's host suffixes are looked up in the
    marketplace list with a lookup join: a broadcast after a size check, or
    with hot suffixes salted if the list is ever too large for that.
    Referrers without '://' have no host and are kept.
    """
    counts = (
        human_hits(hits)
        .where(F.col("referer") != "")
        .groupBy(*by, F.col("referer").alias("value"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    listed = marketplaces.select(F.col("host").alias("_listed")).distinct()
    candidates = counts.withColumn("_suffix", F.explode_outer(dot_suffixes(referer_host(F.col("value")))))
    matched = lookup_join(candidates, listed, "_suffix", "_listed", "left")
    flagged = matched.groupBy(*by, "value", "hits").agg(F.max(F.col("_listed").isNotNull()).alias("_market"))
    return flagged.where(~F.col("_market")).select(*by, "value", "hits")


MEASURE_DAYS = 30
HISTORY_RATE = 10.0


def traffic_band(hits: DataFrame, as_of=None, by=("domain",)) -> DataFrame:
    """Sort domains into bands by direct hits per week.

    ``measuring`` below ``MEASURE_DAYS`` days; then ``no_type_ins`` at a rate of
    0.0, ``residual_awareness`` below ``HISTORY_RATE``, and from there on
    ``history`` with human hits on other paths than ``/`` or
    ``type_ins_without_deep_paths`` without any.
    """
    deep = ~F.col("is_bot") & (F.col("path") != "/")
    per = hits.groupBy(*by).agg(
        F.count_if(F.col("is_direct")).alias("direct"),
        F.min("day").alias("first_day"),
        F.count_if(deep).alias("deep_hits"),
    )
    days = days_measured(F.col("first_day"), as_of)
    rate = rate_per_week(F.col("direct"), days)
    band = (
        F.when(days < MEASURE_DAYS, "measuring")
        .when(rate == 0.0, "no_type_ins")
        .when(rate < HISTORY_RATE, "residual_awareness")
        .when(F.col("deep_hits") > 0, "history")
        .otherwise("type_ins_without_deep_paths")
    )
    return per.select(*by, days.alias("days"), rate.alias("direct_per_week"), "deep_hits", band.alias("band"))


def renewal_review(hits: DataFrame, domains: DataFrame, as_of=None) -> DataFrame:
    """Per portfolio domain, type-in visitors of the last 365 days against the 365 before.

    Both years count direct visitors once per day, and the recent one ends with
    ``as_of``.  ``earlier_direct`` and ``change`` are null where recording began
    after the earlier year did, or never.  Visitors are counted for these two
    years only; the rest of the store gives each domain's first day.
    """
    end = as_of_day(as_of)
    recent = F.col("day") > F.date_sub(end, YEAR_DAYS)
    two_years = hits.where(F.col("is_direct") & (F.col("day") > F.date_sub(end, 2 * YEAR_DAYS)) & (F.col("day") <= end))
    direct = F.col("direct_uniques")
    years = daily_visitors(two_years, ("domain",)).groupBy("domain").agg(
        F.sum(F.when(recent, direct).otherwise(0)).alias("_recent"),
        F.sum(F.when(recent, 0).otherwise(direct)).alias("_earlier"),
    )
    first = hits.groupBy("domain").agg(F.min("day").alias("first_day"))
    measured = F.col("first_day") <= F.date_sub(end, 2 * YEAR_DAYS - 1)
    zero = F.lit(0).cast("long")
    return (
        domains.select("domain_id", "domain")
        .join(first, "domain", "left")
        .join(years, "domain", "left")
        .select(
            "domain_id",
            "domain",
            "first_day",
            F.coalesce("_recent", zero).alias("recent_direct"),
            F.when(measured, F.coalesce("_earlier", zero)).alias("earlier_direct"),
        )
        .withColumn("change", F.col("recent_direct") - F.col("earlier_direct"))
    )
