"""Composite reports: every dashboard figure, and the command-line summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.operators.reports import (
    condensed,
    daily_share_of_peak,
    direct_referred_split,
    hourly_share_of_peak,
    top_referers,
    top_paths,
    totals,
)
from webtraffic.session import staged


def traffic_report(hits: DataFrame, as_of=None, days: int = 90, top: int = 25, by=("domain",)) -> dict[str, DataFrame]:
    """The dashboard's five sections as named DataFrames over one ``hits`` frame.

    Totals, days and hours come from one written table of condensed hits, so
    the hits are scanned three times in all.
    """
    visits = staged(condensed(hits, by), "visits")
    return {
        "totals": totals(visits, as_of, by),
        "daily": daily_share_of_peak(visits, days, by, ordered=False),
        "referers": top_referers(hits, top, by),
        "paths": top_paths(hits, top, by),
        "hours": hourly_share_of_peak(visits, by),
    }


def _melt(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
    wide = df.select(
        F.lit(section).alias("section"),
        "domain",
        item.alias("item"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return wide.unpivot(["section", "domain", "item"], metrics, "metric", "value")


def dashboard_report(hits: DataFrame, as_of=None, days: int = 90, top: int = 25) -> DataFrame:
    """All dashboard figures for every domain as (section, domain, item, metric, value).

    Sections: totals, daily (newest ``days`` days with their share of the peak
    day), referers and paths (``top`` each) and hours.  All five read the same
    ``hits`` frame, so they describe one snapshot of the store.
    """
    return melted(traffic_report(hits, as_of, days, top))


def melted(report: dict[str, DataFrame]) -> DataFrame:
    """The five sections of a report as rows of (section, domain, item, metric, value)."""
    sections = [
        _melt(
            report["totals"],
            "totals",
            F.lit(None).cast("string"),
            ["hits", "bots", "direct", "humans", "days", "direct_per_week"],
        ),
        _melt(
            report["daily"],
            "daily",
            F.date_format("day", "yyyy-MM-dd"),
            ["direct_uniques", "uniques", "bot_hits", "direct_pct", "uniques_pct"],
        ),
        _melt(report["referers"], "referers", F.col("value"), ["hits"]),
        _melt(report["paths"], "paths", F.col("value"), ["hits"]),
        _melt(report["hours"], "hours", F.col("hour").cast("string"), ["hits", "hits_pct"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def command_line_summary(hits: DataFrame, domain: str, as_of=None, days: int = 14, width: int = 40) -> DataFrame:
    """One domain's newest days as direct and referred bar units, with its totals.

    ``days`` below 1 becomes 1, and it never restricts the totals.  A domain
    without hits gives no rows.
    """
    by = ("domain",)
    mine = hits.where(F.col("domain") == F.lit(domain))
    split = direct_referred_split(mine, max(1, int(days)), width, by)
    head = totals(mine, as_of, by).withColumnRenamed("days", "days_measured")
    return split.join(head, "domain").select(
        "day",
        "direct_uniques",
        "uniques",
        "referred_uniques",
        "direct_units",
        "referred_units",
        "hits",
        "bots",
        "direct",
        "humans",
        "first_day",
        "days_measured",
        "direct_per_week",
    ).orderBy(F.desc("day"))
