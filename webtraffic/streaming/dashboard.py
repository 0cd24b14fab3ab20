"""Every dashboard figure kept current while requests are recorded, for months.

The figures follow the hit store and are kept as counts, like those of an
archive (``operators.archive``), so a report reads small tables instead of
all hits, and no query holds state that grows:

* Hits by hour, path and referrer add up: each micro-batch appends its own.
* Unique visitors do not.  The days that a micro-batch touches, mostly the
  current one, are counted anew from the store, and a day's newest counts hold.

Every hundredth micro-batch also appends the sums of its hundred to a table of
their own, so a reader opens few files however long the stream has run.  A
micro-batch that is repeated after a failure appends equal rows, which
readers count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from webtraffic.operators import archive
from webtraffic.plans.dashboard import melted
from webtraffic.schema import HITS
from webtraffic.sources.store import append_hits
from webtraffic.sources.tables import read_hits, read_or_empty
from webtraffic.streaming.requests import read_hit_stream, start_batches, start_hit_stream

# So many micro-batches are summed up together.  Figures already written depend on it.
BATCHES_A_GROUP = 100

DAY_COUNTS = ["hits", "bot_hits", "direct", "direct_uniques", "uniques"]
COLUMNS = {
    "days": "domain string, day date, " + ", ".join(f"{c} long" for c in DAY_COUNTS),
    "hours": "domain string, hour int, is_bot boolean, copies long",
    "paths": "domain string, path string, copies long",
    "referers": "domain string, referer string, copies long",
}


def start_live_dashboard(
    requests: DataFrame,
    domains: DataFrame,
    salt: str,
    store_path: str,
    quarantine_path: str,
    figures_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Record arriving requests into a hit store and keep its dashboard figures current.

    With ``available_now`` the call returns once the requests are recorded, so
    that the figures cover them all.  ``live_dashboard`` reads the figures.
    """
    spark = requests.sparkSession
    recording = start_hit_stream(
        requests, domains, salt, store_path, quarantine_path, f"{checkpoint_path}/recording", available_now, interval
    )
    if available_now:
        for query in recording:
            query.awaitTermination()
    figures = start_figure_stream(spark, store_path, figures_path, f"{checkpoint_path}/figures", available_now, interval)
    return [*recording, figures]


def start_figure_stream(
    spark: SparkSession,
    store_path: str,
    figures_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the dashboard figures of a hit store current, whoever writes to it.

    The first micro-batch counts the hits that the store already holds.
    """
    # A stream needs an existing folder.
    append_hits(spark.createDataFrame([], HITS), store_path)

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # At most one value per calendar day.
        touched = [row.day for row in batch.select("day").distinct().collect()]
        in_days = F.col("day").isin([day for day in touched if day is not None])
        if None in touched:
            in_days = in_days | F.col("day").isNull()
        counts = archive.counted(batch)
        counts["days"] = archive.counted_days(read_hits(session, store_path).where(in_days))
        for name, rows in counts.items():
            recent, summed = _paths(figures_path, name, batch_id // BATCHES_A_GROUP)
            _append(rows, name, batch_id, recent)
            if (batch_id + 1) % BATCHES_A_GROUP == 0:
                _append(_current(session.read.schema(_columns(name)).parquet(recent), name), name, batch_id, summed)

    return start_batches(read_hit_stream(spark, store_path), count, checkpoint_path, available_now, interval)


def live_dashboard(spark: SparkSession, figures_path: str, as_of=None, days: int = 90, top: int = 25) -> DataFrame:
    """Every dashboard figure as (section, domain, item, metric, value), from the counts kept so far.

    While requests arrive, the figures of days may be one micro-batch ahead of
    hours, paths and referrers.
    """
    counts = {name: _current(_written(spark, figures_path, name), name) for name in archive.KEYS}
    return melted(archive.archive_report(counts, as_of, days, top))


def _paths(figures_path: str, name: str, group: int) -> tuple[str, str]:
    """Where a group's micro-batches are written, and where the sums of whole groups are."""
    return f"{figures_path}/{name}/group-{group}", f"{figures_path}/{name}/summed"


def _columns(name: str) -> StructType:
    return StructType.fromDDL(f"{COLUMNS[name]}, batch_id long")


def _append(rows: DataFrame, name: str, batch_id: int, path: str) -> None:
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).select(_columns(name).names).write.mode("append").parquet(path)


def _written(spark: SparkSession, figures_path: str, name: str) -> DataFrame:
    """The sums of whole groups and the micro-batches after them."""
    summed = read_or_empty(spark, _paths(figures_path, name, 0)[1], _columns(name))
    newest = summed.agg(F.max("batch_id")).first()[0]
    group = 0 if newest is None else newest // BATCHES_A_GROUP + 1
    return summed.unionByName(read_or_empty(spark, _paths(figures_path, name, group)[0], _columns(name)))


def _current(rows: DataFrame, name: str) -> DataFrame:
    """One row per key: the newest counts of a day, the sums of everything else."""
    keys = archive.KEYS[name]
    if name != "days":
        return archive.summed([rows.distinct().drop("batch_id")], keys)
    # A store only grows, so of two counts by the same micro-batch the larger is the newer.
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *DAY_COUNTS)).alias("newest"))
    return newest.select(*keys, *[f"newest.{c}" for c in DAY_COUNTS])
