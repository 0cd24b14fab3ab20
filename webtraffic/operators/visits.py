"""Visits of people: their hits grouped by time, the pace of their requests, the domains they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtraffic.operators.reports import human_hits
from webtraffic.session import staged

PAUSE_MINUTES = 30
# A quantile's rank is off by less than 0.4% with sketches of this size.
SKETCH_SIZE = 1000


def visit_window(pause_minutes: int = PAUSE_MINUTES) -> Column:
    """A session window; a pause of exactly ``pause_minutes`` does not end it."""
    return F.session_window("ts", f"{pause_minutes} minutes")


def visit_sessions(hits: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Group each visitor's hits of a stored day and domain into visits.

    A visit ends where the next human hit comes more than ``pause_minutes``
    later.  It is direct if it began with a typed address, whatever came after.
    ``hits`` counts repeated rows too, ``paths`` distinct stored paths.  Hits are
    first summed per path and second, so a reload loop is one row in the shuffle.
    """
    # One row per time and path: what a visit needs to know of them.
    moments = human_hits(hits).groupBy("domain", "day", "visitor", "ts", "path").agg(
        F.count(F.lit(1)).alias("copies"), F.max("is_direct").alias("is_direct")
    )
    visits = moments.groupBy("domain", "day", "visitor", visit_window(pause_minutes).alias("visit")).agg(
        F.min(F.struct("ts", (~F.col("is_direct")).alias("linked"))).alias("first"),
        F.max("ts").alias("ended_at"),
        F.sum("copies").alias("hits"),
        F.count_distinct("path").alias("paths"),
    )
    return visits.select(
        "domain", "day", "visitor", F.col("first.ts").alias("started_at"), "ended_at", "hits", "paths",
        (~F.col("first.linked")).alias("is_direct"),
    )


def request_pace(hits: DataFrame) -> DataFrame:
    """Quantiles of the seconds between a visitor's requests, per browser user agent.

    A pause lies between two human hits of the same domain, day, visitor and
    agent that follow each other.  Rows that repeat exactly count once.  Each
    agent's pauses go into a mergeable sketch, so a very common agent is summed
    in every task before the shuffle and no task sorts its pauses.
    """
    keys = ["domain", "day", "visitor", "user_agent"]
    # Equal rows have equal digests; the other columns need not be shuffled.
    whole = F.xxhash64(*hits.columns, *(F.col(c).isNull() for c in hits.columns))
    once = human_hits(hits).select(*keys, "ts", whole.alias("row")).distinct()
    before = F.lag(F.unix_micros("ts")).over(Window.partitionBy(*keys).orderBy("ts"))
    pauses = once.select("user_agent", ((F.unix_micros("ts") - before) / 1e6).alias("pause")).where("pause is not null")
    sketches = pauses.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("pauses"), F.expr(f"kll_sketch_agg_double(pause, {SKETCH_SIZE})").alias("sketch")
    )
    quantiles = F.expr("kll_sketch_get_quantile_double(sketch, array(0.1D, 0.5D, 0.9D))")
    return sketches.select("user_agent", "pauses", quantiles.alias("q")).select(
        "user_agent", "pauses", *(F.col("q")[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"]))
    )


def shared_visitors(hits: DataFrame) -> DataFrame:
    """Pairs of domains that the same people typed in on the same day, with exact counts.

    Only pairs that share a visitor are ever formed.  Visitors who typed in the
    same domains on a day, such as crawlers that walk through the portfolio with
    a browser's agent, are counted together and paired once.
    """
    typed = staged(
        hits.where("is_direct and domain is not null and visitor is not null").select("day", "visitor", "domain").distinct(),
        "typed-domains",
    )
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "domain")).alias(f"set{seed}") for seed in (1, 2)]
    same = ["domains", "set1", "set2"]
    sets = (
        typed.groupBy("day", "visitor")
        .agg(F.count(F.lit(1)).alias("domains"), *digests)
        .where("domains > 1")
        .groupBy(*same)
        .agg(F.count(F.lit(1)).alias("visitors"), F.min(F.struct("day", "visitor")).alias("example"))
        .select("visitors", "example.day", "example.visitor")
    )
    members = staged(typed.join(sets, ["day", "visitor"]), "domain-sets")
    others = members.select("day", "visitor", F.col("domain").alias("domain_b"))
    shared = (
        members.withColumnRenamed("domain", "domain_a")
        .join(others, ["day", "visitor"])
        .where("domain_a < domain_b")
        .groupBy("domain_a", "domain_b")
        .agg(F.sum("visitors").alias("shared"))
    )
    totals = typed.groupBy("domain").agg(F.count(F.lit(1)).alias("visitors"))
    for side in ("a", "b"):
        shared = shared.join(totals.toDF(f"domain_{side}", f"visitors_{side}"), f"domain_{side}")
    return shared.select("domain_a", "domain_b", "shared", "visitors_a", "visitors_b")
