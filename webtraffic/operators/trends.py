"""How a domain's traffic changes over time: shifts, gaps in the record, next year's visitors."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtraffic.functions.timefn import week_start
from webtraffic.operators.portfolio import YEAR_DAYS
from webtraffic.operators.reports import weekly_direct_visitors

SHIFT_COST = 10.0
LEAST_WEEKS = 4
YEAR = 365.25


def newest_day(hits: DataFrame) -> Column:
    """The newest stored day, as a fixed value; null without hits.

    In a store partitioned by day, Spark reads it from the folder names.
    """
    return F.lit(hits.agg(F.max("day")).first()[0]).cast("date")


def stretches(counts: np.ndarray, cost: float = SHIFT_COST, least: int = LEAST_WEEKS) -> list[int]:
    """First places of the stretches that divide a series of counts at the lowest total cost.

    A stretch of ``n`` counts with the sum ``s`` costs ``cost - s * ln(s / n)``:
    a fixed price, less how well one steady rate explains its counts.
    """
    sums = np.concatenate([[0.0], np.cumsum(counts)])
    best, last = np.full(len(sums), np.inf), np.zeros(len(sums), np.int64)
    best[0] = 0.0
    for end in range(least, len(sums)):
        start = np.arange(end - least + 1)
        total = sums[end] - sums[start]
        fit = total * np.log(np.maximum(total, 1) / (end - start))
        costs = best[start] + cost - np.where(total > 0, fit, 0.0)
        last[end] = np.argmin(costs)
        best[end] = costs[last[end]]
    firsts, end = [], len(counts)
    while end > 0:
        end = int(last[end])
        firsts.append(end)
    return firsts[::-1]


def traffic_shifts(hits: DataFrame, cost: float = SHIFT_COST, least_weeks: int = LEAST_WEEKS) -> DataFrame:
    """The weeks in which a domain's type-in traffic began, grew, faded or stopped.

    The weekly sums of daily direct visitors are divided into stretches of a
    steady rate, ``least_weeks`` long or longer; every stretch but the first is a
    shift.  Only whole weeks (Monday to Sunday) between a domain's first day
    and the newest day of all count, weeks without hits as 0.  Domains measured
    for fewer than two stretches have none.  Visitors are counted by Spark; what a
    task holds of a domain is one number per week.
    """
    named = hits.where("domain is not null")
    series = (
        weekly_direct_visitors(named)
        .groupBy("domain")
        .agg(F.collect_list(F.struct("week_start", "direct_visitors")).alias("weeks"))
        .join(named.groupBy("domain").agg(F.min("day").alias("first_day")), "domain")
    )
    # The first Monday from the first day on, and the Monday after the last whole week.
    first, end = week_start(F.date_add("first_day", 6)), week_start(F.date_add(newest_day(named), 1))

    @F.pandas_udf("array<struct<week_start: date, before: double, after: double>>")
    def shifts(weeks: pd.Series, first: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([_shifts(*row, cost, least_weeks) for row in zip(weeks, first, end)])

    kind = F.expr("case when before = 0 then 'began' when after = 0 then 'stopped' when after > before then 'grew' else 'faded' end")
    return series.select("domain", F.inline(shifts("weeks", first, end))).withColumn("kind", kind)


def _shifts(weeks: list, first: dt.date, end: dt.date, cost: float, least: int) -> list[dict]:
    """The shifts of one domain from its weeks with data."""
    counts = np.zeros(max(0, (end - first).days // 7))
    if len(counts) < 2 * least:
        return []
    for week in weeks:
        place = (week["week_start"] - first).days // 7
        if 0 <= place < len(counts):
            counts[place] = week["direct_visitors"]
    edges = [*stretches(counts, cost, least), len(counts)]
    means = [float(counts[a:b].mean()) for a, b in zip(edges, edges[1:])]
    return [
        {"week_start": first + dt.timedelta(weeks=at), "before": before, "after": after}
        for at, before, after in zip(edges[1:], means, means[1:])
    ]


def recording_gaps(hits: DataFrame, min_visitors: int = 10) -> DataFrame:
    """Stretches of days on which a domain has no hit at all, though it had visitors before.

    Crawlers always come, so silence points to the recorder.  A gap lies after a
    domain's first day and may reach up to the newest day of all, where it is
    still open.  ``visitors_before`` adds up each day's distinct visitors, bots
    included, over as many days right before the gap as it is long; gaps with
    fewer than ``min_visitors`` are left out.
    """
    named = hits.where("domain is not null")
    visitors = named.select("domain", "day", "visitor").distinct()
    daily = visitors.groupBy("domain", "day").agg(F.count("visitor").alias("visitors"))
    following = F.lead("day").over(Window.partitionBy("domain").orderBy("day"))
    gaps = (
        daily.withColumn("next", following)
        .select(
            "domain",
            F.date_add("day", 1).alias("gap_start"),
            F.coalesce(F.date_sub("next", 1), newest_day(named)).alias("gap_end"),
        )
        .where("gap_end >= gap_start")
        .withColumn("days", F.expr("cast(datediff(gap_end, gap_start) + 1 as bigint)"))
    )
    # A gap looks back on as many days as it has, so these rows are no more than the days themselves.
    before = gaps.withColumn("day", F.explode(F.expr("sequence(date_sub(gap_start, cast(days as int)), date_sub(gap_start, 1))")))
    return (
        before.join(daily, ["domain", "day"])
        .groupBy("domain", "gap_start", "gap_end", "days")
        .agg(F.sum("visitors").alias("visitors_before"))
        .where(F.col("visitors_before") >= min_visitors)
    )


def _terms(days: np.ndarray) -> np.ndarray:
    """Level, yearly trend, and yearly season with its first harmonic, for days counted from the newest one."""
    year = days / YEAR
    turn = 2 * np.pi * year
    return np.stack([np.ones(len(days)), year, np.cos(turn), np.sin(turn), np.cos(2 * turn), np.sin(2 * turn)], axis=1)


def next_year_visitors(hits: DataFrame, domains: DataFrame, years: int = 3) -> DataFrame:
    """Each portfolio domain's expected type-in visitors in the 365 days after the newest stored day.

    A least-squares fit explains a domain's daily direct visitors of the last
    ``years`` years, days without hits included, by their level; from one
    measured year on also by the season, and from two years on by a trend.
    Trends are halved, since few go on for long.  The fit needs only sums of
    visitors times each term, which Spark adds up per domain.

    Returns ``domain_id``, ``domain``, ``measured_days``, ``last_year`` (direct
    visitors of the last 365 days) and ``next_year``, never below 0 and null for a domain
    without any hit.
    """
    span = years * YEAR_DAYS
    known = hits.where("domain is not null")
    newest = newest_day(known)
    measured = known.groupBy("domain").agg((F.datediff(newest, F.min("day")) + 1).cast("long").alias("measured_days"))
    at, turn = F.col("at"), F.col("at") * (2 * np.pi / YEAR)
    terms = [F.lit(1.0), at / YEAR, F.cos(turn), F.sin(turn), F.cos(2 * turn), F.sin(2 * turn)]
    sums = (
        known.where(F.col("is_direct") & (F.col("day") > F.date_sub(newest, span)))
        .select("domain", "visitor", F.datediff("day", newest).alias("at"))
        .distinct()
        .groupBy("domain")
        .agg(F.array(*map(F.sum, terms)).alias("sums"), F.count_if(at > -YEAR_DAYS).alias("last_year"))
    )

    @F.pandas_udf("double")
    def expected(sums: pd.Series, measured: pd.Series) -> pd.Series:
        days = np.arange(1 - span, 1)
        # Sums of products of the terms, from each day up to the newest one.
        products = np.cumsum(np.einsum("ij,ik->ijk", _terms(days), _terms(days))[::-1], axis=0)
        ahead = _terms(np.arange(1, YEAR_DAYS + 1))
        ahead[:, 1] /= 2
        ahead = ahead.sum(axis=0)

        def one(own: np.ndarray | None, n: float) -> float | None:
            if np.isnan(n):
                return None
            if own is None:
                return 0.0
            n = min(int(n), span)
            used = [0] if n < YEAR_DAYS else [0, 2, 3, 4, 5] if n < 2 * YEAR_DAYS else list(range(6))
            fit = np.linalg.solve(products[n - 1][np.ix_(used, used)], np.asarray(own, float)[used])
            return max(0.0, float(ahead[used] @ fit))

        return pd.Series([one(own, n) for own, n in zip(sums, measured.astype(float))], dtype=float)

    return (
        domains.select("domain_id", "domain")
        .join(measured, "domain", "left")
        .join(sums, "domain", "left")
        .select(
            "domain_id", "domain", "measured_days",
            F.when(F.col("measured_days").isNotNull(), F.coalesce("last_year", F.lit(0))).alias("last_year"),
            expected("sums", F.col("measured_days").cast("double")).alias("next_year"),
        )
    )
