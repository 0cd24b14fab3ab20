"""Finding and removing benchmark text in training documents.

Every window of consecutive benchmark words goes into a hash set that each task
gets.  Tasks slide the same windows over their documents, check each hash hit
word by word, and report the hit words.  The documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.llm.rolling import BASES, Windows, byte_classes, hashed_words
from webtraffic.llm.tokens import batches_of, in_text_batches
from webtraffic.session import staged

WINDOW_WORDS = 10
# Benchmark text held by every task at once; a larger benchmark is applied in several passes.
PASS_BYTES = 32 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Words end at ASCII characters other than letters and digits.
_CLASSES = byte_classes(bytes(c for c in range(128) if not chr(c).isalnum()))


class _Text(NamedTuple):
    """Word hashes of a list of texts, and the texts the words belong to."""

    hashes: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> _Text:
        words = hashed_words(texts, _CLASSES)
        return cls(words.hashes[0], words.text.astype(np.int32))

    def windows(self, n: int) -> np.ndarray:
        """First words of all windows of ``n`` words within a text."""
        return np.flatnonzero(self.text[: max(0, len(self.text) - n + 1)] == self.text[n - 1 :])


class WindowSet:
    """Hashes of all benchmark windows by length, in order, with their places in the benchmark.

    Windows are hashed in one go and never copied: a benchmark takes about four times its size.
    """

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        self.words = _Text.of([text for _, text in items])
        self.known = np.array([item is not None for item, _ in items], bool)
        self.items = np.array([item or 0 for item, _ in items], np.int64)
        # An item of fewer words is one window.
        size = np.minimum(np.bincount(self.words.text, minlength=len(items)), window)
        hashed, self.lengths = Windows(self.words.hashes, BASES[1]), []
        for n in np.unique(size[size > 0]).tolist():
            start = self.words.windows(n)
            start = start[size[self.words.text[start]] == n]
            hashes = hashed(start, start + n)
            order = np.argsort(hashes)
            self.lengths.append((n, hashes[order], start[order].astype(np.int32)))

    def find(self, words: _Text) -> Iterator[tuple[int, int, np.ndarray]]:
        """Start, length and items of every window that occurs in ``words``."""
        hashed = Windows(words.hashes, BASES[1])
        for n, hashes, places in self.lengths:
            start = words.windows(n)
            found = hashed(start, start + n)
            low = np.searchsorted(hashes, found)
            hits = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == found)
            high = np.searchsorted(hashes, found[hits], "right")
            for at, first, last in zip(start[hits].tolist(), low[hits].tolist(), high.tolist()):
                place = places[first:last]
                # Different windows may share a hash.
                same = self.words.hashes[place[:, None] + np.arange(n)] == words.hashes[at : at + n]
                owners = self.words.text[place[same.all(axis=1)]]
                if len(owners):
                    yield at, n, self.items[owners[self.known[owners]]]


def _scan(texts: list, windows: WindowSet) -> Iterator[tuple[int, list, list]]:
    """Words, hit word ranges ``[start, end)`` and item ids of each text."""
    words = _Text.of(texts)
    ends = np.searchsorted(words.text, np.arange(len(texts)), "right").tolist()
    spans, items = ([[] for _ in texts] for _ in range(2))
    for start, n, owners in windows.find(words):
        k = int(words.text[start])
        first = ends[k - 1] if k else 0
        spans[k].append((start - first, start - first + n))
        items[k].append(owners)
    for first, end, found, owners in zip([0, *ends], ends, spans, items):
        yield end - first, _merged(found), np.unique(np.concatenate(owners)).tolist() if owners else []


def _merged(spans: list) -> list[list[int]]:
    """Sorted, non-overlapping ranges that cover the same words."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
    name: str = "hits",
) -> DataFrame:
    """Add what each whole text shares with the benchmark, as a struct column.

    ``n_words``: words of the text; ``spans``: ranges ``[start, end)`` of its
    words covered by benchmark windows; ``items``: sorted ids of the items
    whose windows occur.  A window is ``window`` consecutive words of one item;
    an item with fewer words is one window, and one without words has none.
    Items without an id count for spans only.  Null texts have no words.

    The benchmark is collected in passes of at most ``pass_bytes`` of text, so
    each task holds a bounded set however large the benchmark is.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("item_text")).where(
        F.col("item_text").isNotNull()
    )
    total = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    passes = int(total // pass_bytes) + 1
    schema = "n_words long, spans array<array<int>>, items array<long>"
    out, source = in_text_batches(docs), F.col(text)
    for k in range(passes):
        part = items
        if passes > 1:
            part = items.where(F.pmod(F.xxhash64("item_text"), F.lit(passes)) == k)
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in part.collect()], window))

        @F.pandas_udf(schema)
        def scan(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for part in batches_of(texts):
                rows += _scan(texts.iloc[part].tolist(), windows.value)
            return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

        column = name if k == 0 else "_more_hits"
        # Called nondeterministic, or a later filter on the hits would scan every text twice.
        out = out.withColumn(column, scan.asNondeterministic()(source))
        if k:

            @F.pandas_udf("array<array<int>>")
            def union(a: pd.Series, b: pd.Series) -> pd.Series:
                return pd.Series([_merged([*x, *y]) for x, y in zip(a, b)])

            out = out.withColumn(
                name,
                F.struct(
                    F.col(f"{name}.n_words"),
                    union(F.col(f"{name}.spans"), F.col("_more_hits.spans")).alias("spans"),
                    F.array_sort(F.array_union(f"{name}.items", "_more_hits.items")).alias("items"),
                ),
            ).drop("_more_hits")
        if passes > 1:
            # A pass ends before the next one's windows are loaded.
            out = staged(out, "benchmark-pass")
    return out


def without_spans(docs: DataFrame, text: str = "text", hits: str = "hits") -> DataFrame:
    """Cut the hit word ranges out of each text, with the separators inside them."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, ranges in zip(texts, spans):
            if value is not None and len(ranges):
                words = [m.span() for m in _WORD.finditer(value)]
                kept, at = [], 0
                for start, end in ranges:
                    kept.append(value[at : words[start][0]])
                    at = words[end - 1][1]
                value = "".join([*kept, value[at:]])
            out.append(value)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, cut.asNondeterministic()(F.col(text), F.col(f"{hits}.spans")))
