"""Session-level helpers: scratch storage, broadcast bound and per-row helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A lookup table is broadcast only when a count proves it has at most this
# many rows; above it, lookup joins shuffle both sides with hot keys salted.
BROADCAST_MAX_ROWS = 250_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes: the session's checkpoint folder.

    When the session names none, a local session gets a fresh temporary
    folder; a cluster session must name a shared one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session exposes settings but no context.
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        return configured.rstrip("/")
    root = sc.getCheckpointDir() or configured
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="webtraffic-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def cores(spark: SparkSession) -> int | None:
    """Tasks that run at a time; None in a remote (Connect) session, which can't tell."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/webtraffic/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the work root and read it back.

    Later steps then read files that every executor reaches instead of
    recomputing ``df``, also after an executor is lost, and every reader sees
    the same rows in the same partitions.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_shared_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed exactly once per row.

    When a later filter tests a derived column, the optimizer moves the test
    below the projection and substitutes every use by its expression, so an
    expensive value (parsed JSON, a lower-cased agent) would be recomputed
    for each use.  A value produced by a generator is a column of its own
    that filters cannot be moved under, so it is computed once.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
