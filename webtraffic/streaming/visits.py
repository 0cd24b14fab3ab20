"""Streams that follow people over time: their visits, and domains they stop typing in.

Both group events with session windows, whose state Spark drops once a session
has ended, and write each result once to a checkpointed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtraffic.functions.hashing import validate_salt
from webtraffic.functions.timefn import utc_day
from webtraffic.operators.ingest import build_hits
from webtraffic.operators.reports import human_hits
from webtraffic.operators.visits import PAUSE_MINUTES, visit_window
from webtraffic.streaming.requests import CLOSE_DELAY_DAYS, start_table_stream

QUIET_DAYS = 14
USUAL_DAYS = 28
USUAL_VISITORS = 14
SPELLS = "domain string, last_day date, days array<struct<day: date, visitors: bigint>>"


def start_visit_stream(
    hits: DataFrame,
    out_path: str,
    checkpoint_path: str,
    pause_minutes: int = PAUSE_MINUTES,
    delay_days: int = CLOSE_DELAY_DAYS,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each visit once it can't grow any more, with the columns of ``visit_sessions``.

    ``hits`` follows the hit store.  A visit is written when the newest hit is
    ``delay_days`` and a pause later than its last one; hits that arrive later
    still are left out.  Distinct paths are told apart by a 64-bit hash.
    """
    visits = (
        human_hits(hits.withWatermark("ts", f"{delay_days} days"))
        .groupBy("domain", "day", "visitor", visit_window(pause_minutes).alias("visit"))
        .agg(
            F.min(F.struct("ts", (~F.col("is_direct")).alias("linked"))).alias("first"),
            F.max("ts").alias("ended_at"),
            F.count(F.lit(1)).alias("hits"),
            F.collect_set(F.xxhash64("path")).alias("paths"),
        )
        .select(
            "domain", "day", "visitor", F.col("first.ts").alias("started_at"), "ended_at", "hits",
            F.size("paths").cast("long").alias("paths"), (~F.col("first.linked")).alias("is_direct"),
        )
    )
    return start_table_stream(visits, out_path, checkpoint_path, available_now, interval)


def start_spell_stream(
    requests: DataFrame,
    domains: DataFrame,
    salt: str,
    out_path: str,
    checkpoint_path: str,
    quiet_days: int = QUIET_DAYS,
    delay_days: int = CLOSE_DELAY_DAYS,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each spell of days with type-in visitors once ``quiet_days`` days without any follow it.

    A spell is written as soon as its last quiet day ended ``delay_days``
    before the newest request of all domains, so a domain that sends nothing
    more is noticed too.  Requests received more than ``delay_days`` after their time (broken
    clocks) play no part.  The state holds the visitors of open days and one
    number per day of each open spell.  ``quiet_alerts`` reads the result.
    """
    validate_salt(salt)
    in_time = requests.where(F.col("received_at") <= F.col("ts") + F.make_dt_interval(F.lit(delay_days)))
    per_visitor = (
        build_hits(in_time, domains, salt)
        .withWatermark("ts", f"{delay_days} days")
        .where("is_direct")
        .groupBy("domain", F.window("ts", "1 day").alias("w"), "visitor")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    per_day = per_visitor.groupBy("domain", F.window("w", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("visitors"))
    # A day stands at its last microsecond, so this gap ends with the last quiet day.
    spell = F.session_window("at", f"{quiet_days} days 1 microsecond")
    spells = (
        per_day.select("domain", F.window_time("w").alias("at"), utc_day(F.col("w.start")).alias("day"), "visitors")
        .groupBy("domain", spell.alias("spell"))
        .agg(F.max("day").alias("last_day"), F.collect_list(F.struct("day", "visitors")).alias("days"))
        .select("domain", "last_day", "days")
    )
    return start_table_stream(spells, out_path, checkpoint_path, available_now, interval)


def quiet_alerts(spells: DataFrame, usual_days: int = USUAL_DAYS, least_visitors: int = USUAL_VISITORS) -> DataFrame:
    """Domains whose usual type-in visitors stayed away after ``last_day``.

    ``usual`` adds up the daily direct visitors of the ``usual_days`` days that
    end with it, also those of an earlier spell; below ``least_visitors`` a
    silence means nothing and gives no alert.  Later visitors withdraw none.
    """
    days = spells.select("domain", "last_day", F.inline("days"))
    recent = Window.partitionBy("domain").orderBy(F.unix_date("day")).rangeBetween(1 - usual_days, 0)
    return (
        days.withColumn("usual", F.sum("visitors").over(recent))
        .where((F.col("day") == F.col("last_day")) & (F.col("usual") >= least_visitors))
        .select("domain", "last_day", "usual")
    )
