"""The hit store: a Parquet table partitioned by UTC day.

Writers here only add files to a store or write a new version of it under
a new path; nothing is updated or deleted in place, so a failed job never
loses stored rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from webtraffic.operators import archive
from webtraffic.operators.reports import daily_visitors
from webtraffic.schema import HIT_COLUMNS
from webtraffic.session import staged
from webtraffic.sources.tables import read_hits

# The id index: blocks of about a million consecutive ids, dealt to so many folders.
ID_BLOCK_BITS = 20
ID_FOLDERS = 1024
# Up to so many ids (some 200 MB) are sent to every executor, so the hits themselves need no shuffle.
BROADCAST_MAX_IDS = 4_000_000
# Up to so many folders, the range of ids in each is tested as well.
ID_RANGES = 64


def append_hits(hits: DataFrame, path: str) -> None:
    """Append hits to the store, creating it on first write; no de-duplication.

    Rows are brought together by day first, so a day gets few files; busy days
    are split into several of the advisory partition size.
    """
    _by_day(hits).mode("append").parquet(path)


def write_version(hits: DataFrame, path: str) -> DataFrame:
    """Write a whole new version of a store to a path that must not exist yet; returns it."""
    _by_day(hits).parquet(path)
    return read_hits(hits.sparkSession, path)


def _by_day(hits: DataFrame) -> DataFrameWriter:
    return hits.select(*HIT_COLUMNS).hint("rebalance", "day").write.partitionBy("day")


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append rows that could not be recorded to a quarantine table."""
    rows.write.mode("append").parquet(path)


def merge_hits(spark: SparkSession, store_path: str, new_hits: DataFrame, written: bool = False) -> DataFrame:
    """Insert new hits whose request id is not yet stored; return the rows added.

    Stored rows are never updated or deleted, so a rerun with the same input
    adds nothing, and an id that is stored already is skipped even if its
    values differ.  The new hits are staged first, unless they are read from a
    ``written`` table already, and stored ids are looked up in the blocks of
    ids they touch (``stored_ids``).  Only ids are compared with the store.
    Those found there are staged, which fixes the rows to add before the store
    changes.  Few of them are broadcast, and of many only the days they lie in
    are joined, so most whole hits need no shuffle to leave them out.
    """
    incoming = new_hits.select(*HIT_COLUMNS)
    if not written:
        incoming = staged(incoming, "hit-staging")
    stored = stored_ids(spark, store_path, incoming)
    known = staged(incoming.select("request_id", "day").join(stored, "request_id", "left_semi"), "known-ids")
    # At most one row per calendar day.
    repeated = {row.day: row["count"] for row in known.groupBy("day").count().collect()}
    ids = known.select("request_id")
    if sum(repeated.values()) == incoming.count():
        added = incoming.limit(0)
    elif sum(repeated.values()) <= BROADCAST_MAX_IDS:
        added = incoming.join(F.broadcast(ids), "request_id", "left_anti").select(*HIT_COLUMNS)
    else:
        # Only hits of days that hold stored ones are shuffled.
        mixed = F.col("day").isNull() | F.col("day").isin([day for day in repeated if day is not None])
        rest = incoming.where(mixed).join(ids, "request_id", "left_anti").select(*HIT_COLUMNS)
        added = incoming.where(~mixed).unionByName(rest)
    append_hits(added, store_path)
    return added


def without_copies(hits: DataFrame) -> DataFrame:
    """Equal hits once, like ``distinct``, for ``hits`` read from a written table.

    Only ids are compared.  Most hits have an id of their own and need no
    shuffle; the few others are told apart as whole rows and written, so
    that later steps don't repeat that.
    """
    unclear = hits.groupBy("request_id").count().where("count > 1 and request_id is not null").select("request_id")
    unclear = staged(unclear, "repeated-ids")
    if unclear.count() > BROADCAST_MAX_IDS:
        return staged(hits.distinct(), "distinct-hits")
    ids = F.broadcast(unclear)
    repeated = hits.join(ids, "request_id", "left_semi").unionByName(hits.where("request_id is null")).distinct()
    single = hits.where("request_id is not null").join(ids, "request_id", "left_anti")
    return single.unionByName(staged(repeated, "distinct-hits")).select(*hits.columns)


def _id_folder(request_id: str) -> Column:
    """The folder of the id index that holds an id: consecutive ids share one."""
    return F.expr(f"cast(pmod(shiftright({request_id}, {ID_BLOCK_BITS}), {ID_FOLDERS}) as int)")


def index_ids(spark: SparkSession, store_path: str) -> str:
    """Bring the store's id index up to date and return its folder.

    The index lies in the store's own folder, where readers of hits skip it.  It
    lists the data files it covers, so files that any writer added since, also
    one that failed right after, are read once, for their ids only.  Should this
    function fail halfway, the next call lists some ids twice, which changes
    no lookup.
    """
    ids_path, files_path = f"{store_path}/_ids", f"{store_path}/_indexed_files"
    spark.createDataFrame([], "request_id long, folder int").write.mode("ignore").partitionBy("folder").parquet(ids_path)
    spark.createDataFrame([], "file string").write.mode("ignore").parquet(files_path)
    covered = {row.file for row in spark.read.schema("file string").parquet(files_path).collect()}
    files = [f for f in read_hits(spark, store_path, missing_ok=True).inputFiles() if f not in covered]
    if files:
        ids = spark.read.schema("request_id long").parquet(*([unquote(f) for f in files] if covered else [store_path]))
        ids = ids.where("request_id is not null").withColumn("folder", _id_folder("request_id"))
        ids.hint("rebalance", "folder").sortWithinPartitions("folder", "request_id").write.mode("append").partitionBy(
            "folder"
        ).parquet(ids_path)
        spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.mode("append").parquet(files_path)
    return ids_path


def stored_ids(spark: SparkSession, store_path: str, hits: DataFrame) -> DataFrame:
    """Request ids of the store that ``hits`` may hold too.

    Reads only the index folders of their ids, and there the range between the
    smallest and the largest.  A late request thus costs one more folder, not
    the ids of the whole store.
    """
    ids = spark.read.schema("request_id long, folder int").parquet(index_ids(spark, store_path))
    touched = hits.where("request_id is not null").groupBy(_id_folder("request_id").alias("folder")).agg(
        F.min("request_id").alias("low"), F.max("request_id").alias("high")
    ).collect()
    ids = ids.where(F.col("folder").isin([row.folder for row in touched]))
    if 0 < len(touched) <= ID_RANGES:
        ids = ids.where(reduce(or_, [F.col("request_id").between(row.low, row.high) for row in touched]))
    return ids.select("request_id")


def erase_domain(spark: SparkSession, store_path: str, domain: str, out_path: str) -> DataFrame:
    """Write the next version of the store without one domain's rows.

    Stores are copy-on-write: the new version goes to ``out_path`` and the
    old one is left for its owner to retire, so a failed run never loses
    data.  Day partitions that hold the domain are rewritten without its
    rows; the others are carried over unchanged.  Matching is on exact text,
    and rows with a null domain always stay.  Returns the new version.
    """
    hits = read_hits(spark, store_path)
    keep = F.col("domain").isNull() | (F.col("domain") != F.lit(domain))
    return write_version(hits.where(keep), out_path)


def compact(spark: SparkSession, store_path: str, out_path: str) -> DataFrame:
    """Write the next version of a store whose days hold many small files.

    Every stored row is carried over unchanged under its stored day, repeated
    ones included.  A day gets one file, or several of the advisory partition
    size if it is large.  The old version stays whole for its owner to retire.
    """
    return write_version(read_hits(spark, store_path), out_path)


def archive_hits(
    spark: SparkSession, store_path: str, cutoff: dt.date, archive_path: str, out_path: str, earlier: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Replace a store's hits of days before ``cutoff`` by counts; returns the archive and the remaining hits.

    The counts, with those of the ``earlier`` archive if one is named, are
    written to ``archive_path`` first, and only then the store without the
    archived days to ``out_path``.  Both are new versions, so a run that failed
    is repeated with new paths and counts nothing twice.  The old visitor data
    is gone once the owner deletes the old store.  Hits without a day stay.
    """
    hits, old = read_hits(spark, store_path), F.col("day") < F.lit(cutoff)
    counts = archive.counted(hits.where(old))
    if earlier:
        counts = archive.combined(read_archive(spark, earlier), counts)
    for name, table in counts.items():
        table.write.parquet(f"{archive_path}/{name}")
    remaining = write_version(hits.where(F.col("day").isNull() | ~old), out_path)
    return read_archive(spark, archive_path), remaining


def read_archive(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of an archive written by ``archive_hits``."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in archive.KEYS}


def touched_days(fresh: DataFrame) -> DataFrame:
    """The (domain, day) keys that new hits add rows to."""
    return fresh.select("domain", "day").distinct()


def refresh_daily(store_hits: DataFrame, daily: DataFrame, fresh: DataFrame) -> DataFrame:
    """The daily table after new hits: touched (domain, day) rows recomputed.

    Only the touched days are read again from the store: there is at most one
    value per calendar day, so they are collected into a partition filter.
    Every other row of the daily table is kept as it was.
    """
    keys = touched_days(fresh)
    days = [row.day for row in keys.select("day").distinct().collect()]
    store_hits = store_hits.where(F.col("day").isin(days))
    touched = keys.select(F.col("domain").alias("_t_domain"), F.col("day").alias("_t_day"))
    match_store = store_hits["domain"].eqNullSafe(touched["_t_domain"]) & (store_hits["day"] == touched["_t_day"])
    affected = store_hits.join(touched, match_store, "left_semi")
    recomputed = daily_visitors(affected, ("domain",))
    match_daily = daily["domain"].eqNullSafe(touched["_t_domain"]) & (daily["day"] == touched["_t_day"])
    kept = daily.join(touched, match_daily, "left_anti")
    return kept.unionByName(recomputed)
