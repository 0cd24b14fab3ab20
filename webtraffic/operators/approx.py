"""Approximate reports for very large portfolios.

Distinct visitor counts use DataSketches HLL sketches (``hll_sketch_agg``)
with 2^14 buckets: a relative standard error under 1%, so the stated 5% bound
is more than five standard errors.  Unlike ``approx_count_distinct``, whose
buffer is a fixed register array of about 13 KB per group, a sketch starts as
a short list of hashed values and only grows to its cap for large groups, so
the many small (domain, day) groups of a parked portfolio stay cheap to
shuffle, and small counts come out practically exact.  Sketches also merge,
so daily sketches roll up to any span without rescanning hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.operators.reports import human_hits

LG_BUCKETS = 14


def _distinct_estimate(c) -> "F.Column":
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, LG_BUCKETS))


def approx_humans(hits: DataFrame, by=("domain",)) -> DataFrame:
    """Exact hits and bots, estimated distinct human visitor-days, per group."""
    return hits.groupBy(*by).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("is_bot")).alias("bots"),
        _distinct_estimate(F.when(~F.col("is_bot"), F.col("visitor"))).alias("humans"),
    )


def approx_daily_uniques(hits: DataFrame, by=("domain",)) -> DataFrame:
    """Per group and day: estimated direct and human uniques, exact bot hits."""
    return hits.groupBy(*by, "day").agg(
        _distinct_estimate(F.when(F.col("is_direct"), F.col("visitor"))).alias("direct_uniques"),
        _distinct_estimate(F.when(~F.col("is_bot"), F.col("visitor"))).alias("uniques"),
        F.count_if(F.col("is_bot")).alias("bot_hits"),
    )


TOP_ITEMS = 200
TRACKED_ITEMS = 10_000
MIN_SHARE = 0.0075


def heavy_paths(hits: DataFrame, share: float = MIN_SHARE, by: str = "domain") -> DataFrame:
    """Paths with at least ``share`` of a group's human hits, in one pass over the store.

    Each group keeps a frequent-items sketch of at most ``TRACKED_ITEMS`` paths,
    so a long tail of distinct paths is never shuffled.  A null group is a group
    of its own.
    """
    sketched = human_hits(hits).groupBy(by).agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(path, {TOP_ITEMS}, {TRACKED_ITEMS})").alias("_top"),
    )
    return (
        sketched.select(by, "_total", F.explode("_top").alias("_found"))
        .select(by, "_total", F.col("_found.item").alias("value"), F.col("_found.count").alias("hits"))
        .where(F.col("hits") >= F.col("_total") * share)
        .drop("_total")
    )
