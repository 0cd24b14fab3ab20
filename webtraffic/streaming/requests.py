"""Streaming ingestion and running reports over an arriving request log.

Every query here is checkpointed, so it can stop and restart at any point
without losing or doubling rows:

* ``start_hit_stream`` records each micro-batch with the batch recording rule
  and adds the hits whose request id the store does not hold yet.  The store
  itself tells repeated lines apart, however late a copy or a whole file
  arrives, and repeating a batch after a failure adds nothing.
* Running reports follow the hit store (``read_hit_stream``), keep their state
  in Spark's state store and write each micro-batch's changed rows, tagged
  with the batch id, to a change-log table.  A reader takes the newest version
  of every key; replaying a batch writes identical rows and changes nothing.
* ``start_daily_visitor_stream`` emits each (domain, day) once it closes: two
  chained windowed aggregations in append mode under a watermark on ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from webtraffic.functions.timefn import utc_day, utc_hour
from webtraffic.operators.reports import fill_hours
from webtraffic.operators.ingest import build_hits
from webtraffic.functions.hashing import validate_salt
from webtraffic.schema import HITS, REQUESTS
from webtraffic.session import cores, staged
from webtraffic.sources.store import merge_hits, without_copies

CLOSE_DELAY_DAYS = 7
CLOSE_DELAY = f"{CLOSE_DELAY_DAYS} days"
# For fewer requests, shuffling them costs less than the small tables that comparing ids alone takes.
LARGE_BATCH = 100_000


def read_request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of arriving Parquet request files as a stream, fixed schema."""
    reader = spark.readStream.schema(REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _start_stateful(rows: DataFrame, writer, available_now: bool, interval: str | None) -> StreamingQuery:
    """Start a query that keeps state, in no more partitions than there are cores.

    Each micro-batch writes files for every partition of every state, however
    little changed in it, so the many partitions of a large batch shuffle would
    take most of the time.  A checkpoint keeps the number it was begun with.
    """
    spark = rows.sparkSession
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    # The query copies the settings when it starts.
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(usual), cores(spark) or int(usual))))
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def start_batches(
    rows: DataFrame, write, checkpoint_path: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``write``."""
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()


def read_hit_stream(spark: SparkSession, store_path: str) -> DataFrame:
    """Hits as they are added to an existing hit store, each once."""
    return spark.readStream.schema(HITS).parquet(store_path)


def _evenly_filed(batch: DataFrame) -> bool:
    """Whether a large micro-batch comes in files that keep every core about equally busy."""
    usable = cores(batch.sparkSession)
    if usable is None:
        return False
    files = batch.groupBy(F.input_file_name()).count().agg(F.sum("count").alias("all"), F.max("count").alias("most")).first()
    return (files["all"] or 0) >= LARGE_BATCH and files["most"] * usable <= 2 * files["all"]


def start_hit_stream(
    requests: DataFrame,
    domains: DataFrame,
    salt: str,
    hits_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Continuously record arriving requests into a day-partitioned hit store.

    The store may also have batch writers.  Requests without a time go to the
    quarantine table.
    """
    validate_salt(salt)

    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Copies of a request give equal hits, also when they were received at different times.
        if _evenly_filed(batch):
            hits = without_copies(staged(build_hits(batch, domains, salt), "new-hits"))
            merge_hits(spark, hits_path, hits, written=True)
        else:
            # One task reads a large file, so its requests are dealt to all tasks before the costly recording rule.
            dealt = batch.repartition("request_id")
            merge_hits(spark, hits_path, build_hits(dealt, domains, salt).distinct())

    hit_writer = requests.writeStream.foreachBatch(record).option("checkpointLocation", f"{checkpoint_path}/hits")
    bad_writer = (
        requests.where(F.col("ts").isNull())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
    )
    return [
        _trigger(hit_writer, available_now, interval).start(),
        _trigger(bad_writer, available_now, interval).start(),
    ]


def start_daily_visitor_stream(
    requests: DataFrame,
    domains: DataFrame,
    salt: str,
    out_path: str,
    checkpoint_path: str,
    delay: str = CLOSE_DELAY,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Exact daily direct and human uniques per domain, each day emitted once closed.

    A day closes when the largest event time seen, minus ``delay``, passes its
    end; rows older than that are late and left out.  State is about one row
    per visitor per open day.
    """
    hits = build_hits(requests, domains, salt)
    unique = hits.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["request_id"])
    per_visitor = unique.groupBy("domain", F.window("ts", "1 day").alias("w"), "visitor").agg(
        F.max("is_direct").alias("_direct"),
        F.max(~F.col("is_bot")).alias("_human"),
        F.count_if(F.col("is_bot")).alias("_bots"),
    )
    per_day = per_visitor.groupBy("domain", F.window("w", "1 day").alias("w")).agg(
        F.count_if(F.col("_direct")).alias("direct_uniques"),
        F.count_if(F.col("_human")).alias("uniques"),
        F.sum("_bots").cast("long").alias("bot_hits"),
    )
    start_secs = F.unix_seconds(F.col("w.start"))
    daily = per_day.select(
        "domain",
        F.date_from_unix_date(((start_secs - F.pmod(start_secs, F.lit(86400))) / 86400).cast("int")).alias("day"),
        "direct_uniques",
        "uniques",
        "bot_hits",
    )
    return start_table_stream(daily, out_path, checkpoint_path, available_now, interval)


def start_table_stream(
    rows: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Append each finished row to a Parquet table exactly once."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _start_stateful(rows, writer, available_now, interval)


def _start_changelog(
    updates: DataFrame, out_path: str, checkpoint_path: str, available_now: bool, interval: str | None
) -> StreamingQuery:
    # Readers find an empty change log, not a missing one, until the first rows arrive.
    columns = StructType([*updates.schema, StructField("batch_id", IntegerType())])
    updates.sparkSession.createDataFrame([], columns).write.mode("ignore").parquet(out_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out_path)

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return _start_stateful(updates, writer, available_now, interval)


def latest_versions(
    spark: SparkSession, path: str, keys: list[str], values: list[str], snapshot: str | None = None
) -> DataFrame:
    """The newest version of every key in a change-log table.

    With ``snapshot`` (written by ``compact_changelog``), only change-log rows
    from later batches are read besides it; each micro-batch writes files of
    its own, so Parquet statistics on ``batch_id`` skip the older ones.
    """
    log = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        newest_in_base = base.agg(F.max("batch_id")).first()[0]
        if newest_in_base is not None:
            log = base.unionByName(log.where(F.col("batch_id") > F.lit(newest_in_base)))
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_changelog(
    spark: SparkSession, path: str, keys: list[str], values: list[str], out_path: str, snapshot: str | None = None
) -> None:
    """Write the newest version of every key, with its batch id, as a snapshot.

    The change log itself is left as it is; later reads pass the snapshot to
    ``latest_versions`` and skip the batches it already covers.
    """
    log = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        newest_in_base = base.agg(F.max("batch_id")).first()[0]
        if newest_in_base is not None:
            log = base.unionByName(log.where(F.col("batch_id") > F.lit(newest_in_base)))
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
    newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_v.batch_id").alias("batch_id")).write.parquet(out_path)


def start_hour_histogram_stream(
    hits: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Running non-bot hits per domain and UTC hour; every row is kept, late or not."""
    counts = hits.groupBy("domain", utc_hour(F.col("ts")).cast("long").alias("hour")).agg(
        F.count_if(~F.col("is_bot")).alias("hits")
    )
    return _start_changelog(counts, out_path, checkpoint_path, available_now, interval)


def hour_histogram_from_changelog(spark: SparkSession, path: str, snapshot: str | None = None) -> DataFrame:
    """The 24-hour histogram of every domain seen so far, zero-filled."""
    return fill_hours(latest_versions(spark, path, ["domain", "hour"], ["hits"], snapshot), ("domain",))


def start_top_paths_stream(
    hits: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Running human hit counts per domain and exact path."""
    counts = hits.where(~F.col("is_bot")).groupBy("domain", F.col("path").alias("value")).agg(F.count(F.lit(1)).alias("hits"))
    return _start_changelog(counts, out_path, checkpoint_path, available_now, interval)


def top_paths_from_changelog(
    spark: SparkSession, path: str, limit: int = 25, snapshot: str | None = None
) -> DataFrame:
    """Each domain's ``limit`` most requested paths, ties by ascending value."""
    latest = latest_versions(spark, path, ["domain", "value"], ["hits"], snapshot)
    w = Window.partitionBy("domain").orderBy(F.desc("hits"), F.asc("value"))
    return latest.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")


def start_totals_stream(
    hits: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Running per-visitor-day counters of every domain.

    The state holds one row per (domain, visitor): exact distinct counting
    needs every visitor-day seen, and late rows are kept, so it cannot expire.
    """
    counters = hits.groupBy("domain", "visitor").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("is_bot")).alias("bots"),
        F.count_if(F.col("is_direct")).alias("direct"),
        F.max(~F.col("is_bot")).alias("human"),
        F.min("day").alias("first_day"),
    )
    return _start_changelog(counters, out_path, checkpoint_path, available_now, interval)


def totals_from_changelog(spark: SparkSession, path: str, snapshot: str | None = None) -> DataFrame:
    """Hits, bots, direct hits, human visitor-days and first day per domain."""
    latest = latest_versions(
        spark, path, ["domain", "visitor"], ["hits", "bots", "direct", "human", "first_day"], snapshot
    )
    return latest.groupBy("domain").agg(
        F.sum("hits").cast("long").alias("hits"),
        F.sum("bots").cast("long").alias("bots"),
        F.sum("direct").cast("long").alias("direct"),
        F.count_if(F.col("human")).alias("humans"),
        F.min("first_day").alias("first_day"),
    )


def start_open_day_stream(
    requests: DataFrame,
    hits: DataFrame,
    out_path: str,
    checkpoint_path: str,
    delay_days: int = CLOSE_DELAY_DAYS,
    available_now: bool = False,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Running visitors of the days that ``start_daily_visitor_stream`` has not emitted yet.

    ``hits`` follows the hit store, which holds each request once, so every hit
    of an open day counts, however late it arrived.  A day's state goes once
    the day has closed.  ``requests`` gives the newest time seen, which decides
    what is open; owners' report views move it too.
    """
    visitors = (
        hits.withWatermark("ts", f"{delay_days} days")
        .groupBy("domain", F.window("ts", "1 day").alias("w"), "visitor")
        .agg(
            F.max("is_direct").alias("is_direct"),
            F.min("is_bot").alias("is_bot"),
            F.count_if(F.col("is_bot")).alias("bot_hits"),
        )
        .select("domain", utc_day(F.col("w.start")).alias("day"), "visitor", "is_direct", "is_bot", "bot_hits")
    )
    newest = requests.agg(F.max("ts").alias("newest"))
    return [
        _start_changelog(frame, f"{out_path}/{name}", f"{checkpoint_path}/{name}", available_now, interval)
        for name, frame in (("visitors", visitors), ("newest", newest))
    ]


def open_days_from_changelog(spark: SparkSession, path: str, delay_days: int = CLOSE_DELAY_DAYS) -> DataFrame:
    """Direct uniques, uniques and bot hits so far of every domain and open day.

    A day is open while it ends later than ``delay_days`` before the newest
    time seen; only such days are read from the change log.
    """
    newest = spark.read.parquet(f"{path}/newest").agg(utc_day(F.max("newest"))).first()[0]
    values = ["is_direct", "is_bot", "bot_hits"]
    latest = latest_versions(spark, f"{path}/visitors", ["domain", "day", "visitor"], values)
    first_open = F.date_sub(F.lit(newest).cast("date"), delay_days)
    return latest.where(F.col("day") >= first_open).groupBy("domain", "day").agg(
        F.count_if(F.col("is_direct")).alias("direct_uniques"),
        F.count_if(~F.col("is_bot")).alias("uniques"),
        F.sum("bot_hits").cast("long").alias("bot_hits"),
    )
