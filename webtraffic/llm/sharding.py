"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.operators.joins import lookup_join
from webtraffic.operators.ranking import global_row_number

SEED = 42


def interleaved_shards(
    docs: DataFrame, shards: int, doc_id: str = "doc_id", source: str = "source", seed: int = SEED
) -> DataFrame:
    """Deal rows into ``shards`` so that each one matches the overall mixture of sources.

    Rows are shuffled by a seeded hash and ranked within their source.  Sorted
    by rank divided by the source's size, the sources interleave in proportion,
    and cutting that order evenly gives each shard its share of every source,
    with row counts at most one apart.  Adds ``shard`` and ``slot``, the place
    in the shard from 0; other columns stay, so pass only the needed ones.

    A null source is a source of its own, and rows that repeat exactly get
    places of their own.  Both rankings are range-partitioned sorts, so a source
    that holds a third of all rows is spread over many tasks.
    """
    others = [F.col(c) for c in docs.columns if c not in (doc_id, source)]
    mixed = docs.withColumn("_mix", F.xxhash64(F.lit(seed), doc_id, *others))
    ranked = global_row_number(mixed, [F.col(source), F.col("_mix"), F.col(doc_id)], "_place", dtype="long")
    sizes = ranked.groupBy(F.col(source).alias("_source")).agg(
        F.min("_place").alias("_from"), F.count(F.lit(1)).alias("_size")
    )
    placed = lookup_join(ranked, sizes, source, "_source", "inner", null_safe=True).withColumn(
        "_fraction", (F.col("_place") - F.col("_from") + 0.5) / F.col("_size")
    )
    ordered = global_row_number(
        placed.drop("_source", "_from", "_size"), [F.col("_fraction"), F.col("_mix"), F.col("_place")], "_order", dtype="long"
    )
    total = max(1, ranked.count())
    return (
        ordered.withColumn("shard", F.expr(f"cast((_order - 1) * {shards} div {total} as int)"))
        # A shard starts at the first place whose quotient reaches its number.
        .withColumn("slot", F.expr(f"_order - 1 - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_mix", "_place", "_fraction", "_order")
    )
