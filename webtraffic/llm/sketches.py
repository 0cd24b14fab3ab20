"""Near-duplicate groups from bottom-k sketches of word shingles.

One hash function orders all shingles, and a document's sketch keeps the
smallest values of its set.  Inverted lists of these values bring documents
with enough values in common together, the sketch of two sets' union estimates
their similarity, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.llm.components import connected_components
from webtraffic.llm.rolling import BASES, Windows, byte_classes, hashed_words
from webtraffic.llm.tokens import batches_of, in_text_batches
from webtraffic.operators.joins import lookup_join
from webtraffic.session import BROADCAST_MAX_ROWS, staged

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH_VALUES = 64
CELL_BYTES = 1 << 23
LINKS_AT_ONCE = 10_000
_CLASSES = byte_classes(b" \t\n\v\f\r")


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles; all words together if they are fewer."""
    found = hashed_words(texts, _CLASSES)
    ends = np.searchsorted(found.text, np.arange(len(texts)), "right")
    sizes = np.diff(ends, prepend=0)
    windows = Windows(found.hashes[0], BASES[1])
    sets = []
    for end, size in zip(ends.tolist(), sizes.tolist()):
        start = np.arange(end - size, max(end - words + 1, end - size + min(size, 1)))
        sets.append(np.unique(windows(start, np.minimum(start + words, end))))
    return sets


def least_estimate(min_percent: int) -> float:
    """The estimate below which a pair is dropped: six standard deviations under the similarity asked for."""
    share = min_percent / 100
    return max(1 / SKETCH_VALUES, share - 6 * (share * (1 - share) / SKETCH_VALUES) ** 0.5)


Near = Callable[[int, np.ndarray], np.ndarray]


def _near_sketches(rows: list[np.ndarray], min_percent: int) -> Near:
    """Estimated similarity of one sketch and others: the share of both among the least values of the union."""
    sizes = np.array([len(row) for row in rows])
    table = np.full((len(rows), SKETCH_VALUES), np.iinfo(np.uint64).max)
    for row, values in zip(table, rows):
        row[: len(values)] = values
    column, least = np.arange(SKETCH_VALUES), least_estimate(min_percent)

    def near(pivot: int, others: np.ndarray) -> np.ndarray:
        own = rows[pivot]
        place = np.searchsorted(own, table[others])
        shared = (own[np.minimum(place, len(own) - 1)] == table[others]) & (column < sizes[others, None])
        before = np.cumsum(shared, axis=1) - shared
        in_both = (shared & (column + place - before < SKETCH_VALUES)).sum(axis=1)
        union = np.minimum(SKETCH_VALUES, len(own) + sizes[others] - shared.sum(axis=1))
        return in_both >= least * union - 1e-9

    return near


def _near_sets(rows: list[np.ndarray], min_percent: int) -> Near:
    """Exact similarity of one full set and others."""
    sizes = np.array([len(row) for row in rows])

    def near(pivot: int, others: np.ndarray) -> np.ndarray:
        own, result = rows[pivot], np.zeros(len(others), bool)
        low, high = np.minimum(sizes[others], len(own)), np.maximum(sizes[others], len(own))
        able = np.flatnonzero(100 * low >= min_percent * high)
        if len(able):
            values = np.concatenate([rows[i] for i in others[able]])
            found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            first = np.r_[0, np.cumsum(sizes[others[able]])[:-1]]
            both = np.add.reduceat(found, first, dtype=np.int64)
            result[able] = 100 * both >= min_percent * (len(own) + sizes[others[able]] - both)
        return result

    return near


def _spanning(n: int, near: Near) -> list[tuple[int, int]]:
    """Links that connect all of ``n`` rows that ``near`` connects, one per row reached.

    A row is compared only with those not reached yet, so a group of copies
    costs about one comparison a row.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            pivot = reached.pop()
            hit = near(pivot, left)
            links += [(pivot, other) for other in left[hit].tolist()]
            reached += left[hit].tolist()
            left = left[~hit]
    return links


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Nodes and values of one cell after the other, from rows sorted by cell."""
    cell, nodes, values = None, [], []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
        for start, end in zip(edges, edges[1:]):
            if start < end and cells[start] != cell:
                if len(nodes) > 1:
                    yield np.array(nodes), values
                cell, nodes, values = cells[start], [], []
            nodes += batch["node"].iloc[start:end].tolist()
            values += [row.view(np.uint64) for row in batch["values"].iloc[start:end]]
    if len(nodes) > 1:
        yield np.array(nodes), values


def _compared(rows: DataFrame, prepare: Callable[[list[np.ndarray], int], Near], min_percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all near nodes of each cell."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = []
        for nodes, values in _cells(batches):
            links += [(nodes[i], nodes[j]) for i, j in _spanning(len(nodes), prepare(values, min_percent))]
            if len(links) > LINKS_AT_ONCE:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long")


def _links(
    rows: DataFrame, prepare: Callable[[list[np.ndarray], int], Near], min_percent: int, cell_bytes: int
) -> DataFrame:
    """Links that connect all near nodes of each cell of ``rows`` (``cell``, ``node``, ``values``).

    A cell over ``cell_bytes`` is cut into blocks that all hold its first node.
    In a group of copies, nearly all nodes link to that one or to each other
    there.  Only the nodes left apart then meet every block.
    """
    rows = staged(rows, "cells")
    weight = F.sum(8 * F.size("values")) / cell_bytes
    large = staged(
        rows.groupBy("cell").agg(F.ceil(weight).cast("int").alias("blocks"), F.min("node").alias("pivot")).where("blocks > 1"),
        "large-cells",
    )
    if large.isEmpty():
        return _compared(rows, prepare, min_percent)
    rows = rows.join(F.broadcast(large) if large.count() <= BROADCAST_MAX_ROWS else large, "cell", "left")
    every, own = F.expr("sequence(0, blocks - 1)"), F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).when(F.col("node") == F.col("pivot"), every).otherwise(F.array(own))
    first = rows.select("cell", "node", "values", F.explode(blocks).alias("block"))
    links = staged(
        _compared(first.select(F.xxhash64("cell", "block").alias("cell"), "node", "values"), prepare, min_percent), "links"
    )
    groups = connected_components(links)
    pivots = groups.select(F.col("node").alias("pivot"), F.col("component").alias("pivot_component"))
    apart = rows.where("blocks > 1").join(groups, "node", "left").join(pivots, "pivot", "left").where(
        "node != pivot and not coalesce(component = pivot_component, false)"
    )
    parts = apart.groupBy("cell").agg(F.ceil(weight).cast("int").alias("parts"))
    apart = staged(apart.select("cell", "node", "values", "blocks"), "nodes-apart")
    parts = staged(parts, "parts-apart")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    guests = apart.join(parts, "cell").select("cell", "node", "values", F.explode(every).alias("block"), part.alias("part"))
    hosts = rows.where("blocks > 1").join(parts, "cell").select(
        "cell", "node", "values", own.alias("block"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part")
    )
    meeting = guests.union(hosts).select(F.xxhash64("cell", "block", "part").alias("cell"), "node", "values")
    return links.union(_compared(meeting, prepare, min_percent))


def _candidate_cells(sets: DataFrame, min_percent: int) -> DataFrame:
    """Cells of sets that may be near each other: ``cell``, ``node`` and ``values`` (the sketch).

    Sketches of a near pair share a known part of their values.  If every
    sketch lists its values rarest first, the pair then meets in the list of
    one of the first few.  Frequent values come last, so a passage that very many
    documents quote brings none of them together.  Values held by the same
    documents count as one list.
    """
    values = sets.select("node", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = staged(
        values.groupBy("value")
        .agg(F.count(F.lit(1)).alias("documents"), F.bit_xor(F.xxhash64("node")).alias("list"))
        .where("documents > 1"),
        "shared-values",
    )
    # Values of one document alone are its rarest, and take up places.
    first = F.expr(f"size(held) - cast(ceil({least_estimate(min_percent)!r} * size - 1e-9) as int) + 1")
    lists = (
        values.join(shared, "value")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("documents", "list", "value"))).alias("held"))
        .withColumn("first", first)
        .where("first > 0")
        .select("node", F.explode(F.expr("array_distinct(slice(held, 1, first).list)")).alias("cell"))
    )
    return lists.join(sets.select("node", F.col("sketch").alias("values")), "node").select("cell", "node", "values")


def near_duplicate_sets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``min_percent`` of their union or more.

    A-Z count as lower case and words end at white space; a text of fewer words
    is one shingle.  Returns ``doc_id``, ``n_shingles`` (distinct ones) and
    ``component_id``, the smallest document id that links reach, one row per
    input row.  Texts without words, null ones included, link with nothing.
    Rows without an id take part and get the id of their group, if any.
    Shingles are compared by 64-bit hashes.
    """

    @F.pandas_udf("n_shingles long, node long, sketch array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        sets = [s for part in batches_of(texts) for s in shingle_sets(texts.iloc[part].tolist(), words)]
        return pd.DataFrame({
            "n_shingles": [len(s) for s in sets],
            # The hashes are random, so their exclusive or names the set.
            "node": pd.array([int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else None for s in sets], "Int64"),
            "sketch": [s[:SKETCH_VALUES].view(np.int64) for s in sets],
        })

    @F.pandas_udf("array<long>")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([s.view(np.int64) for part in batches_of(texts) for s in shingle_sets(texts.iloc[part].tolist(), words)])

    source = in_text_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = staged(
        source.select("doc_id", F.xxhash64("text").alias("text_key"), sketched.asNondeterministic()("text").alias("s"))
        .select("doc_id", "text_key", "s.*"),
        "sketches",
    )
    sets = staged(
        prints.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.first("sketch").alias("sketch")
        ),
        "distinct-sets",
    )
    likely = connected_components(_links(_candidate_cells(sets, min_percent), _near_sketches, min_percent, cell_bytes))
    wanted = staged(
        likely.join(sets, "node").select(F.col("component").alias("cell"), "node", F.col("text_key").alias("wanted_key")),
        "likely-sets",
    )
    keyed = source.withColumn("text_key", F.xxhash64("text"))
    full = (
        lookup_join(keyed, wanted, "text_key", "wanted_key", "inner")
        .select("cell", "node", full_set("text").alias("values"))
        .groupBy("cell", "node")
        .agg(F.first("values").alias("values"))
    )
    groups = connected_components(_links(full, _near_sets, min_percent, cell_bytes))
    member = staged(
        sets.select("node", "first_id").join(groups, "node", "left").select(
            "node", "first_id", F.coalesce("component", "node").alias("component")
        ),
        "set-groups",
    )
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(member.join(smallest, "component").select("node", "component_id"), "set-ids")
    with_words = prints.where("node is not null").join(named, "node").select("doc_id", "n_shingles", "component_id")
    without = prints.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return with_words.union(without)
