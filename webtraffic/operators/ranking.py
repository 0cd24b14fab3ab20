"""Distributed global ranking without a single-partition window.

A window with no ``partitionBy`` sorts every row in one task.  Instead the
rows are range-partitioned and sorted once and written with their partition
number and their position in it.  A row's rank is the number of rows in
earlier partitions plus that position.  Both parts are read from the written
table: a second run of the range partitioning may draw other boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtraffic.session import staged


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, dtype: str = "int"
) -> DataFrame:
    """Add a 1-based row number over the whole frame in ``order``, no gaps or ties.

    Rows that are equal in every column of ``order`` share a partition, so
    end the order with a column that tells them apart.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = staged(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_row", F.monotonically_increasing_id()),
        "ranked-rows",
    )
    # Row ids are consecutive within a partition and start at its number << 33.
    position = F.col("_rank_row") - F.shiftleft(F.col("_rank_part").cast("long"), 33)
    earlier = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, not by the data.
    offsets = (
        ordered.groupBy("_rank_part")
        .agg(F.count(F.lit(1)).alias("_rank_rows"))
        .select("_rank_part", F.coalesce(F.sum("_rank_rows").over(earlier), F.lit(0)).alias("_rank_offset"))
    )
    return (
        ordered.join(F.broadcast(offsets), "_rank_part")
        .withColumn(name, (F.col("_rank_offset") + position + 1).cast(dtype))
        .drop("_rank_part", "_rank_row", "_rank_offset")
    )
