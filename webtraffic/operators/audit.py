"""Audits of stored hits against today's rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtraffic.functions.bots import with_bot_flag
from webtraffic.functions.timefn import epoch_seconds, utc_day
from webtraffic.operators.ingest import exclude_report_requests, flag_direct
from webtraffic.operators.reports import hour_counters

USER_AGENT_CAP = 500
_EPOCH = dt.date(1970, 1, 1)


def _maybe_cut(user_agent: Column) -> Column:
    """True for an agent that fills the byte cap, up to a dropped split character."""
    return F.coalesce(F.octet_length(user_agent).between(USER_AGENT_CAP - 3, USER_AGENT_CAP), F.lit(False))


def bot_flag_audit(hits: DataFrame) -> DataFrame:
    """Stored hits whose bot flag disagrees with today's rule on the stored agent.

    ``cut`` marks user agents at the byte cap (or up to three bytes below it,
    where a split character was dropped): a crawler word past the cap may
    explain a stored ``true`` there.  No row is changed.
    """
    rule = F.col("rule_is_bot")
    checked = with_bot_flag(hits, name="rule_is_bot")
    return checked.where(~rule.eqNullSafe(F.col("is_bot"))).select(
        "request_id",
        "domain",
        "day",
        "user_agent",
        "is_bot",
        "rule_is_bot",
        _maybe_cut(F.col("user_agent")).alias("cut"),
    )


def restated_hits(hits: DataFrame) -> DataFrame:
    """Stored hits under today's bot rule, without batches that were appended twice.

    The rule is applied to the stored user agent.  An agent at the byte cap may
    have lost a crawler word, so a stored ``true`` stands there.  Rows with a
    request id that are equal in every column become one; rows without an id
    all stay, since equal ones may be separate requests.  Restating again
    changes nothing.
    """
    rule = with_bot_flag(hits, name="_rule")
    bot = F.col("_rule") | (F.col("is_bot") & _maybe_cut(F.col("user_agent")))
    restated = rule.withColumn("is_bot", bot).withColumn(
        "is_direct", ~F.col("is_bot") & F.coalesce(F.col("referer") == "", F.lit(False))
    )
    restated = restated.select(*hits.columns)
    known = F.col("request_id").isNotNull()
    return restated.where(known).distinct().unionByName(restated.where(~known))


def listing_changes(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Days whose published export figures differ from corrected ones, with both.

    Takes two exports (``reports.daily_export``).  Days on which all three
    figures agree are left out; one that only a single export holds counts as
    changed, with nulls for the other.  Both exports are laid together and grouped, so a
    null domain or day matches itself.
    """
    figures = {"direct": "direct_unique_visitors", "visitors": "unique_visitors", "bot_hits": "filtered_bot_hits"}
    pairs = [(f"published_{name}", f"corrected_{name}") for name in figures]
    both = published.select("domain", "day", *[F.col(c).alias(f"published_{n}") for n, c in figures.items()]).unionByName(
        corrected.select("domain", "day", *[F.col(c).alias(f"corrected_{n}") for n, c in figures.items()]),
        allowMissingColumns=True,
    )
    days = both.groupBy("domain", "day").agg(*[F.max(c).alias(c) for pair in pairs for c in pair])
    same = [F.col(before).eqNullSafe(F.col(after)) for before, after in pairs]
    return days.where(~(same[0] & same[1] & same[2]))


def lost_requests(requests: DataFrame, domains: DataFrame, hits: DataFrame) -> DataFrame:
    """Per domain and day, how many requests the hit store never recorded.

    Counts distinct request ids that should have been recorded (with a time,
    not an owner's report view) on days between the store's first and last one.
    A request is lost when its id is nowhere in the store; ``lost_direct``
    counts the direct ones among them.  An empty store gives no rows.
    """
    first, last = hits.agg(F.min("day"), F.max("day")).first()
    if first is None:
        first, last = _EPOCH + dt.timedelta(days=1), _EPOCH
    since, until = ((d - _EPOCH).days * 86_400 for d in (first, last + dt.timedelta(days=1)))
    # Compared as timestamps, so that the scan skips requests of other days.
    due = requests.where(
        (F.col("ts") >= F.timestamp_seconds(F.lit(since))) & (F.col("ts") < F.timestamp_seconds(F.lit(until)))
    )
    due = (
        flag_direct(exclude_report_requests(due, domains))
        .select("request_id", "domain", utc_day(F.col("ts")).alias("day"), "is_direct")
        .distinct()
    )
    stored = hits.where(F.col("request_id").isNotNull()).select("request_id").distinct()
    lost = F.col("_stored").isNull()
    return (
        due.join(stored.withColumn("_stored", F.lit(True)), "request_id", "left")
        .groupBy("domain", "day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(lost).alias("lost"),
            F.count_if(lost & F.col("is_direct")).alias("lost_direct"),
        )
    )


# Chi-square critical value for 23 degrees of freedom at the 5% level: a
# 24-hour histogram whose statistic stays below it is indistinguishable from
# a uniform spread of requests over the day.
CHI_SQUARE_23_AT_5_PERCENT = 35.172
MIN_HITS_FOR_FLATNESS = 48


def histogram_flatness(hits: DataFrame, by=("domain",)) -> DataFrame:
    """Test per group whether human hits spread evenly over the hours of the day.

    ``chi_square`` compares the 24 hourly counts with equal ones, and ``flat`` is
    true when it stays below the 5% critical value.  With fewer than
    ``MIN_HITS_FOR_FLATNESS`` hits the test means little and ``flat`` is null.
    ``entropy_ratio`` is 1.0 for equal counts; ``peak_hour_share`` is the
    busiest hour's part of all hits.
    """
    counts = hour_counters(hits, by)
    total = F.aggregate("_hours", F.lit(0).cast("long"), lambda acc, x: acc + x)
    expected = total / F.lit(24.0)
    chi = F.aggregate(
        F.transform("_hours", lambda x: (x - expected) * (x - expected) / expected),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    entropy = F.aggregate(
        F.transform("_hours", lambda x: F.when(x > 0, -(x / total) * F.log(x / total)).otherwise(0.0)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    enough = total >= MIN_HITS_FOR_FLATNESS
    return counts.select(
        *by,
        total.alias("human_hits"),
        F.size(F.filter("_hours", lambda x: x > 0)).alias("active_hours"),
        F.when(total > 0, F.array_max("_hours") / total).alias("peak_hour_share"),
        F.when(total > 0, entropy / F.log(F.lit(24.0))).alias("entropy_ratio"),
        F.when(total > 0, chi).alias("chi_square"),
        F.when(enough, chi < F.lit(CHI_SQUARE_23_AT_5_PERCENT)).alias("flat"),
    )


# Paths that vulnerability scanners and crawlers request and people do not
# type: crawler control files and well-known probe targets.
PROBE_PATHS = [
    "/robots.txt", "/sitemap.xml", "/.env", "/.git/config", "/wp-login.php",
    "/xmlrpc.php", "/wp-admin/", "/admin", "/phpinfo.php", "/.well-known/security.txt",
]
MANY_DOMAINS = 3
AROUND_THE_CLOCK_HOURS = 12
BURST_PER_MINUTE = 20


def impersonating_crawlers(hits: DataFrame) -> DataFrame:
    """Visitor-days with a browser user agent that behave like a crawler.

    Only hits that passed the bot rule are examined.  A visitor value is one
    address on one day, the same on every domain, so it can be followed
    across the portfolio for that day.  Reasons:

    * ``many_domains``: it reached at least three domains; people rarely
      type several parked names in a day.
    * ``around_the_clock``: it was active in at least twelve UTC hours.
    * ``probe_paths``: it asked for crawler control files or probe targets.
    * ``burst``: at least twenty requests within one minute.

    Output: one row per flagged visitor-day with its features and reasons.
    All counts are exact and come from one scan: hits are counted per minute,
    per domain and per path of each visitor-day, so a very busy address is
    spread over as many groups, and the features are read off these counts.
    Hits without a visitor or day are left out.
    """
    human = hits.where(~F.col("is_bot")).dropna(subset=["visitor", "day"])
    second = epoch_seconds(F.col("ts"))
    human = human.select("visitor", "day", "domain", "path", (second - F.pmod(second, F.lit(60))).alias("minute"))
    keys = ("visitor", "day")
    counts = human.groupingSets([(*keys, "minute"), (*keys, "domain"), (*keys, "path")], *human.columns).agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.grouping(column) == 0).alias(f"by_{column}") for column in ("minute", "domain", "path")],
    )
    hour = F.pmod(F.col("minute"), F.lit(86_400)) / 3600
    features = counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("by_minute"), F.col("n"))).alias("hits"),
        F.count_if(F.col("by_domain") & F.col("domain").isNotNull()).alias("domains"),
        F.count_if(F.col("by_path") & F.col("path").isNotNull()).alias("paths"),
        # One bit per hour needs no further distinct count.
        F.coalesce(F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour.cast("int")))), F.lit(0))
        .cast("long")
        .alias("active_hours"),
        F.coalesce(F.sum(F.when(F.col("path").isin(PROBE_PATHS), F.col("n"))), F.lit(0)).alias("probe_hits"),
        F.max(F.when(F.col("by_minute"), F.col("n"))).alias("peak_minute_hits"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("domains") >= MANY_DOMAINS, F.lit("many_domains")),
            F.when(F.col("active_hours") >= AROUND_THE_CLOCK_HOURS, F.lit("around_the_clock")),
            F.when(F.col("probe_hits") > 0, F.lit("probe_paths")),
            F.when(F.col("peak_minute_hits") >= BURST_PER_MINUTE, F.lit("burst")),
        )
    )
    flagged = features.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return flagged.select(
        "visitor", "day", "hits", "domains", "paths", "active_hours", "probe_hits", "peak_minute_hits", "reasons"
    )
