"""Counts that replace old hits: small, without visitor data, enough for every dashboard figure.

An archive is four tables of counts per domain.  They hold no pseudonyms, user
agents or times of single requests:

* ``days``: hits, bot hits, direct hits and the daily uniques of each day;
* ``hours``: hits by hour of the day, over all days together;
* ``paths`` and ``referers``: human hits of every value, rare ones included,
  since a rare path may become a frequent one later.

Counts of different hits are added up, so an archive can grow in any steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.functions.timefn import utc_hour
from webtraffic.operators import reports

DOMAIN = ("domain",)
KEYS = {
    "days": ["domain", "day"],
    "hours": ["domain", "hour", "is_bot"],
    "paths": ["domain", "path"],
    "referers": ["domain", "referer"],
}


def counted(hits: DataFrame) -> dict[str, DataFrame]:
    """The archive tables of ``hits``; a null domain or day is a group like others."""
    human = reports.human_hits(hits)
    copies = F.count(F.lit(1)).alias("copies")
    return {
        "days": counted_days(hits),
        "hours": hits.groupBy("domain", utc_hour(F.col("ts")).cast("int").alias("hour"), "is_bot").agg(copies),
        "paths": human.groupBy(*KEYS["paths"]).agg(copies),
        "referers": human.where("referer != ''").groupBy(*KEYS["referers"]).agg(copies),
    }


def counted_days(hits: DataFrame) -> DataFrame:
    """The ``days`` table of ``hits``, which must hold all hits of their days."""
    flags = hits.groupBy(*KEYS["days"]).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if("is_direct").alias("direct")
    )
    return summed([reports.daily_visitors(hits, DOMAIN), flags], KEYS["days"])


def combined(*archives: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One archive with the counts of several, which must describe different hits.

    A day should lie in one archive only: without pseudonyms, people who appear
    in two parts of a day count twice.
    """
    return {name: summed([archive[name] for archive in archives], keys) for name, keys in KEYS.items()}


def summed(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """Tables of counts added up by ``keys``."""
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table, allowMissingColumns=True)
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in values])


def archive_report(archive: dict[str, DataFrame], as_of=None, days: int = 90, top: int = 25) -> dict[str, DataFrame]:
    """The dashboard's five sections from counts alone, as ``traffic_report`` gives them from hits.

    One figure differs: ``humans`` adds up the uniques of all days, since a
    pseudonym lives for one day.
    """
    counts = archive["days"].groupBy("domain").agg(
        F.sum("hits").alias("hits"),
        F.sum("bot_hits").alias("bots"),
        F.sum("direct").alias("direct"),
        F.sum("uniques").alias("humans"),
        F.min("day").alias("first_day"),
    )
    hours = archive["hours"].withColumn("ts", F.timestamp_seconds(F.col("hour") * 3600))
    paths, referers = (archive[name].withColumn("is_bot", F.lit(False)) for name in ("paths", "referers"))
    return {
        "totals": reports.headline(counts, as_of, DOMAIN),
        "daily": reports.share_of_peak_day(archive["days"], days, DOMAIN),
        "referers": reports.top_referers(referers, top, DOMAIN),
        "paths": reports.top_paths(paths, top, DOMAIN),
        "hours": reports.hourly_share_of_peak(hours, DOMAIN),
    }
