"""Near-duplicate groups from 64-bit SimHash fingerprints, found with deletion variants.

Fingerprints link when at most three bits differ.  Cut into two halves of 32
bits, one half then differs in at most one bit, so two linked fingerprints
agree on a half with one bit left out.  Each distinct fingerprint is indexed
under its 64 such variants; fingerprints that share one are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.llm.components import connected_components, star_edges
from webtraffic.llm.tokens import in_text_batches
from webtraffic.session import staged

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CELL_ROWS = 4096  # fingerprints compared with each other in one cell of the index
BLOCK_ROWS = 1 << 18


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles of a text with A-Z in lower case; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if n > 1 else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK_ROWS):
        block = hashes[start : start + BLOCK_ROWS].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of each whole text as a signed long, ``fingerprint``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return in_text_batches(docs).withColumn("fingerprint", simhash(F.col(text)))


def _index(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 variants: the half and the bit left out, then the other 31 bits."""
    return fingerprints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "fingerprint",
        F.expr(
            "shiftleft(cast(bit as bigint), 32)"
            " | (shiftrightunsigned(fingerprint, 32 * (bit div 32)) & 4294967295L & ~shiftleft(1L, bit % 32))"
        ).alias("cell"),
    )


def _split_hot(indexed: DataFrame, fingerprints: DataFrame, cell_rows: int) -> DataFrame:
    """Spread variants shared by more than ``cell_rows`` fingerprints over cells of pairs of blocks.

    A variant joins two values of a half, so it can only be that frequent if
    one of the values is shared by half as many fingerprints.  The few such
    values name the variants to count.
    """
    halves = fingerprints.select(
        F.explode(
            F.expr("array(named_struct('half', 0, 'bits', fingerprint & 4294967295L),"
                   " named_struct('half', 1, 'bits', shiftrightunsigned(fingerprint, 32)))")
        ).alias("h")
    )
    frequent = halves.groupBy("h.half", "h.bits").count().where(F.col("count") > cell_rows // 2)
    suspects = staged(
        frequent.select("half", "bits", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("bit"))
        .select(F.expr("shiftleft(cast(32 * half + bit as bigint), 32) | (bits & ~shiftleft(1L, bit))").alias("cell"))
        .distinct(),
        "frequent-variants",
    )
    if suspects.isEmpty():
        return indexed
    blocks = (
        indexed.join(suspects, "cell", "left_semi")
        .groupBy("cell")
        .agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    blocks = staged(blocks, "variant-blocks")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)),
    )
    return indexed.join(blocks, "cell", "left").select(
        "fingerprint", F.explode(F.coalesce(pairs, F.array("cell"))).alias("cell")
    )


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Linked fingerprints of whole cells, reduced to one link per fingerprint and group."""
    cell, value = rows["cell"].to_numpy(), rows["fingerprint"].to_numpy()
    left, right = [], []
    first = np.arange(len(cell))
    step = 0
    while len(first):
        step += 1
        first = first[first + step < len(cell)]
        first = first[cell[first] == cell[first + step]]
        near = first[np.bitwise_count((value[first] ^ value[first + step]).view(np.uint64)) <= max_bits]
        left.append(value[near])
        right.append(value[near + step])
    return star_edges(np.concatenate(left or [value[:0]]), np.concatenate(right or [value[:0]]))


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a < b`` that connect all distinct fingerprints at most ``max_bits`` (up to 3) bits apart.

    Not every near pair gets a row of its own: within a cell one link per
    fingerprint keeps its group connected.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one bit left out find up to 3 differing bits")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) < BLOCK_ROWS:
                continue
            # The last cell may go on in the next batch.
            cell = held["cell"].to_numpy()
            whole = int(np.searchsorted(cell, cell[-1]))
            yield _links(held.iloc[:whole], max_bits)
            held = held.iloc[whole:].reset_index(drop=True)
        if held is not None:
            yield _links(held, max_bits)

    cells = _split_hot(_index(fingerprints), fingerprints, cell_rows)
    n = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        cells.repartition(n, "cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are connected by links of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest document id of the group, one row per input row.  Texts without
    words, null ones included, have fingerprint 0 and form groups like any
    other.  A group without any non-null id has a null ``component_id``.
    """
    prints = staged(
        with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text")), "_text", words)
        .select("doc_id", "fingerprint"),
        "fingerprints",
    )
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    member = staged(member, "fingerprint-groups")
    smallest = staged(member.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-ids")
    named = staged(member.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-ids")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
