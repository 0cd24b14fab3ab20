"""Read-side reports over the hit store.

Every report takes ``by``: ``()`` treats the store as one site, and
``("domain",)`` gives the same figures for every domain of a portfolio in one
job (a null domain is a group of its own).  All distinct counts are exact.

Plan shapes:

* Aggregations use partial (map-side) aggregation before their shuffle, so a
  hot domain or a very frequent scanner address costs one row per task.
* Daily uniques group by (keys, day, visitor) first and count flags second,
  which avoids the row copies Spark makes for two distinct aggregates.
* The hour histogram keeps 24 counters per group in one aggregation and
  explodes them afterwards, so zero hours need no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtraffic.functions.rounding import bar_units, percent_of_peak, rate_per_week
from webtraffic.functions.text import referer_host
from webtraffic.functions.timefn import utc_hour, week_start

By = Sequence[str]

# Stored text columns whose most frequent values can be reported.
TEXT_COLUMNS = ("path", "referer", "host", "language", "user_agent")


def as_of_day(as_of: dt.date | str | Column | None) -> Column:
    """The report date: a given date, or today in UTC."""
    if as_of is None:
        now = F.unix_seconds(F.current_timestamp())
        return F.date_from_unix_date(((now - F.pmod(now, F.lit(86400))) / 86400).cast("int"))
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def human_hits(hits: DataFrame) -> DataFrame:
    """Hits whose stored bot flag is false; the flag is never recomputed."""
    return hits.where(~F.col("is_bot"))


def condensed(hits: DataFrame, by: By = ("domain",)) -> DataFrame:
    """One row per visitor, day, hour and flags, with the number of hits in ``copies``.

    ``traffic_counts``, ``daily_visitors`` and ``hour_counters`` give the same
    figures from these rows as from the hits, so a job that needs several of
    them can write this much smaller table once instead of scanning all hits
    for each.
    """
    hour = utc_hour(F.col("ts")).alias("_hour")
    rows = hits.groupBy(*by, "day", "visitor", "is_bot", "is_direct", hour)
    return rows.agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("copies")).drop("_hour")


def _count_hits(hits: DataFrame, condition: Column) -> Column:
    """Number of hits that meet a condition, of single hits or condensed ones."""
    if "copies" not in hits.columns:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0)).cast("long")


def traffic_counts(hits: DataFrame, by: By = ()) -> DataFrame:
    """Hits, bot hits, direct hits (reloads count), human visitor-days, first day."""
    out = hits.groupBy(*by).agg(
        _count_hits(hits, F.lit(True)).alias("hits"),
        _count_hits(hits, F.col("is_bot")).alias("bots"),
        _count_hits(hits, F.col("is_direct")).alias("direct"),
        F.count_distinct(F.when(~F.col("is_bot"), F.col("visitor"))).alias("humans"),
        F.min("day").alias("first_day"),
    )
    return out


def days_measured(first_day: Column, as_of) -> Column:
    """Calendar days from the first day to the report date, inclusive, at least 1."""
    return F.greatest(F.lit(1), F.datediff(as_of_day(as_of), first_day) + 1).cast("long")


def measurement_span(hits: DataFrame, as_of=None, by: By = ("domain",)) -> DataFrame:
    """First recorded day (bots included) and days measured up to ``as_of``."""
    first = hits.groupBy(*by).agg(F.min("day").alias("first_day"))
    return first.withColumn("days", days_measured(F.col("first_day"), as_of))


def totals(hits: DataFrame, as_of=None, by: By = ()) -> DataFrame:
    """The headline record, with direct hits per week rounded exactly.

    The weekly rate counts direct hits, not unique visitors, and its span ends
    at the report date, so it decays while a domain gets no traffic.
    """
    return headline(traffic_counts(hits, by), as_of, by)


def headline(counts: DataFrame, as_of=None, by: By = ()) -> DataFrame:
    """Traffic counts with the days measured and the direct hits per week."""
    days = days_measured(F.col("first_day"), as_of)
    return counts.select(
        *by,
        "hits",
        "bots",
        "direct",
        "humans",
        "first_day",
        days.alias("days"),
        rate_per_week(F.col("direct"), days).alias("direct_per_week"),
    )


def daily_visitors(hits: DataFrame, by: By = ()) -> DataFrame:
    """Per stored day: distinct direct visitors, distinct humans, bot hits."""
    per_visitor = hits.groupBy(*by, "day", "visitor").agg(
        F.max(F.col("is_direct")).alias("_direct"),
        F.max(~F.col("is_bot")).alias("_human"),
        _count_hits(hits, F.col("is_bot")).alias("_bots"),
    )
    known = F.col("visitor").isNotNull()
    return per_visitor.groupBy(*by, "day").agg(
        F.count_if(F.col("_direct") & known).alias("direct_uniques"),
        F.count_if(F.col("_human") & known).alias("uniques"),
        F.sum("_bots").cast("long").alias("bot_hits"),
    )


def hour_counters(hits: DataFrame, by: By) -> DataFrame:
    """Per group, an array of 24 non-bot hit counts by UTC hour of ``ts``."""
    hour = utc_hour(F.col("ts"))
    human = ~F.col("is_bot")
    counters = [_count_hits(hits, human & (hour == h)) for h in range(24)]
    return hits.groupBy(*by).agg(F.array(*counters).alias("_hours"))


def hour_histogram(hits: DataFrame, by: By = ()) -> DataFrame:
    """Non-bot hits per UTC hour of ``ts``: always 24 rows per group."""
    counters = hour_counters(hits, by)
    return counters.select(*by, F.posexplode("_hours").alias("hour", "hits")).withColumn(
        "hour", F.col("hour").cast("long")
    )


def fill_hours(counts: DataFrame, by: By = (), hour: str = "hour", value: str = "hits") -> DataFrame:
    """Expand sparse per-hour counts to all 24 hours, zero where absent.

    Counts are first summed per group and hour, so each group gathers at most
    24 entries whatever the input; the hours are then generated per group,
    with no join against an hour table.
    """
    per_hour = counts.groupBy(*by, F.col(hour).cast("long").alias("_hour")).agg(F.sum(value).alias("_n"))
    per_group = per_hour.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("_hour", "_n"))).alias("_m")
    )
    hours = per_group.select(*by, "_m", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    return hours.select(
        *by,
        F.col("_h").cast("long").alias(hour),
        F.coalesce(F.element_at("_m", F.col("_h").cast("long")), F.lit(0)).cast("long").alias(value),
    )


def hourly_share_of_peak(hits: DataFrame, by: By = ("domain",)) -> DataFrame:
    """The hour histogram with each hour as a percentage of the busiest one."""
    counters = hour_counters(hits, by).withColumn(
        "_peak", F.greatest(F.lit(1), F.array_max("_hours"))
    )
    exploded = counters.select(*by, "_peak", F.posexplode("_hours").alias("hour", "hits"))
    return exploded.select(
        *by,
        F.col("hour").cast("long").alias("hour"),
        "hits",
        percent_of_peak(F.col("hits"), F.col("_peak")).alias("hits_pct"),
    )


def recent_days(daily: DataFrame, limit: int | None = 90, by: By = ("domain",)) -> DataFrame:
    """Each group's newest ``limit`` days that have data, newest first.

    Days without data do not count, so the newest 14 days may reach back
    months.  Per group this is a window limit, which Spark applies partially
    before its shuffle; a group holds at most one row per calendar day.
    """
    return _newest_days(daily, limit, by).orderBy(*by, F.desc("day"))


def _newest_days(daily: DataFrame, limit: int | None, by: By) -> DataFrame:
    """The newest ``limit`` days per group, in no particular order."""
    if limit is not None and limit < 1:
        raise ValueError("limit must be positive")
    if limit is None:
        return daily
    if not by:
        return daily.orderBy(F.desc("day")).limit(limit)
    w = Window.partitionBy(*by).orderBy(F.desc("day"))
    return daily.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")


def _peak_uniques(by: By) -> Column:
    return F.greatest(F.lit(1), F.max("uniques").over(Window.partitionBy(*by)))


def daily_share_of_peak(
    hits: DataFrame, limit: int = 90, by: By = ("domain",), ordered: bool = True
) -> DataFrame:
    """Recent days with direct and total uniques as a percentage of the peak day.

    The peak is taken over the returned days only.  Rows come newest first
    per group unless ``ordered`` is false (for callers that reshape them).
    """
    shares = share_of_peak_day(daily_visitors(hits, by), limit, by)
    return shares.orderBy(*by, F.desc("day")) if ordered else shares


def share_of_peak_day(daily: DataFrame, limit: int = 90, by: By = ("domain",)) -> DataFrame:
    """The newest days of a daily table with their uniques as a percentage of the peak day, unordered."""
    peak = _peak_uniques(by)
    return _newest_days(daily, limit, by).select(
        *by,
        "day",
        "direct_uniques",
        "uniques",
        "bot_hits",
        percent_of_peak(F.col("direct_uniques"), peak).alias("direct_pct"),
        percent_of_peak(F.col("uniques"), peak).alias("uniques_pct"),
    )


def direct_referred_split(
    hits: DataFrame, limit: int = 14, width: int = 40, by: By = ("domain",)
) -> DataFrame:
    """Recent days' human uniques split into direct and referred bar units.

    A visitor who arrived both ways on a day counts as direct.
    """
    recent = _newest_days(daily_visitors(hits, by), limit, by)
    peak = _peak_uniques(by)
    referred = F.col("uniques") - F.col("direct_uniques")
    return recent.select(
        *by,
        "day",
        "direct_uniques",
        "uniques",
        referred.alias("referred_uniques"),
        bar_units(F.col("direct_uniques"), peak, width).alias("direct_units"),
        bar_units(referred, peak, width).alias("referred_units"),
    ).orderBy(*by, F.desc("day"))


def top_values(
    hits: DataFrame,
    column: str,
    limit: int | None = 25,
    by: By = ("domain",),
    where: Column | None = None,
    with_rank: bool = False,
) -> DataFrame:
    """Most frequent exact values of a stored column among human hits.

    Rows are counted with repeats; ties are broken by ascending value (UTF-8
    byte order), so the cut is deterministic.  Rows with a number of hits in
    ``copies`` count that often.
    """
    if limit is not None and limit < 1:
        raise ValueError("limit must be positive")
    if column not in TEXT_COLUMNS:
        raise ValueError(f"top values are kept for {', '.join(TEXT_COLUMNS)}, not {column}")
    rows = human_hits(hits)
    if where is not None:
        rows = rows.where(where)
    counts = rows.groupBy(*by, F.col(column).alias("value")).agg(_count_hits(hits, F.lit(True)).alias("hits"))
    order = [F.desc("hits"), F.asc("value")]
    if not by and not with_rank:
        ranked = counts.orderBy(*order)
        return ranked.limit(limit) if limit is not None else ranked
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked if with_rank else ranked.drop("rank")


def top_referers(hits: DataFrame, limit: int | None = 25, by: By = ()) -> DataFrame:
    """Most frequent non-empty referrers (a single space counts) among human hits."""
    return top_values(hits, "referer", limit, by, where=F.col("referer") != "")


def top_paths(hits: DataFrame, limit: int | None = 25, by: By = ()) -> DataFrame:
    """Most requested exact paths among human hits, root and query strings included."""
    return top_values(hits, "path", limit, by)


def deep_paths(hits: DataFrame, limit: int | None = 25, by: By = ("domain",)) -> DataFrame:
    """Most requested paths other than exactly '/', a sign of a former site."""
    return top_values(hits, "path", limit, by, where=F.col("path") != "/")


def daily_export(hits: DataFrame, by: By = ("domain",), days: int = 3650) -> DataFrame:
    """Rows of the sales-listing export: newest ``days`` days, oldest first."""
    recent = _newest_days(daily_visitors(hits, by), days, by)
    return recent.select(
        *by,
        "day",
        F.col("direct_uniques").alias("direct_unique_visitors"),
        F.col("uniques").alias("unique_visitors"),
        F.col("bot_hits").alias("filtered_bot_hits"),
    ).orderBy(*by, "day")


def weekly_direct_visitors(hits: DataFrame, by: By = ("domain",)) -> DataFrame:
    """Direct and human visitor-days summed per week starting on Monday."""
    daily = daily_visitors(hits, by)
    return daily.groupBy(*by, week_start(F.col("day")).alias("week_start")).agg(
        F.sum("direct_uniques").cast("long").alias("direct_visitors"),
        F.sum("uniques").cast("long").alias("visitors"),
        F.count(F.lit(1)).alias("days_with_data"),
    )


def top_referer_hosts(hits: DataFrame, limit: int | None = 25, by: By = ("domain",)) -> DataFrame:
    """Most frequent referrer hosts among human hits, per group.

    Rows are counted per exact referrer first, so the host is taken once per
    distinct referrer; a referrer without '://' has no host and counts under
    a null host.  Ties are broken by ascending host.
    """
    per_referer = (
        human_hits(hits)
        .where(F.col("referer") != "")
        .groupBy(*by, "referer")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_host = per_referer.groupBy(*by, referer_host(F.col("referer")).alias("host")).agg(
        F.sum("_n").cast("long").alias("hits"),
        F.count(F.lit(1)).alias("referers"),
    )
    order = [F.desc("hits"), F.asc_nulls_first("host")]
    if not by:
        ranked = per_host.orderBy(*order)
        return ranked.limit(limit) if limit is not None else ranked
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = per_host.withColumn("_rn", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("_rn") <= limit)
    return ranked.drop("_rn")
