"""Removing passages that occur earlier in the corpus.

A copied passage may begin and end anywhere, so two kinds of passages are
hashed: lines and sentences, and windows of consecutive words.  Which windows are
taken depends only on their own words and those next to them, so copies share
them wherever they stand.  Digests are grouped over the whole corpus, and the
earliest occurrence (smallest document id, then position) stays.  Only digests
travel; the texts are shuffled once, to meet their own removals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from webtraffic.llm.tokens import batches_of, in_text_batches
from webtraffic.session import staged

MIN_WORDS = 30
UNIT_ENDS = ("\n", ". ", "! ", "? ", "。", "！", "？")
REACH = 16
KNOWN_WORDS = 500_000
# Both are 3 modulo 4, so that swapped words change the digest.
_MULTIPLIERS = (0x94D049BB133111EB, 0xD6E8FEB86659FD93)
_WORD = re.compile(r"\S+")
# Scripts written without spaces: each of their characters counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_CHARACTER_OR_WORD = re.compile(f"[{_UNSPACED}]|[^\\s{_UNSPACED}]+")


def remove_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    unit_ends: Sequence[str] | None = None,
    min_words: int = MIN_WORDS,
    reach: int = REACH,
) -> DataFrame:
    """Remove repeated passages of ``min_words`` words or more, keeping each one's earliest occurrence.

    Words are compared in lower case, whatever white space is between them; in
    scripts without spaces every character is one.  Lines and sentences also
    repeat by chance, so they go only where they follow each other in one earlier
    text too and hold ``min_words`` words or more together, or where part of them
    belongs to such a passage.

    Of ``reach`` consecutive windows at least one is compared.  A passage that
    begins or ends inside a sentence is thus always found from ``min_words +
    reach - 1`` words on, and up to ``reach - 1`` words may stay at such an end.
    A reach of 1 compares every window and misses nothing, for more work.

    With ``unit_ends``, only whole units that end after any of these strings are
    compared: pass ``["\\n"]`` for lines, or ``["\\n\\n"]`` for paragraphs.

    All columns stay.  ``text`` loses the removed passages, and ``removed`` lists
    their character ranges ``[start, end)`` in the original text.  Null texts
    stay null.  Rows that repeat exactly count as one and stay alike; ids may
    be null, such rows rank first.
    """
    ends = re.compile("|".join(map(re.escape, UNIT_ENDS if unit_ends is None else unit_ends)))
    window = min_words if unit_ends is None else 0
    keyed = in_text_batches(docs).withColumn("_text_key", F.xxhash64(text))
    source = keyed.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("_id"), "_text_key", F.col(text).alias("_text"))
    schema = StructType(source.schema.fields[:2])
    for name, kind in [("_at", IntegerType()), ("_end", IntegerType()), ("_h1", LongType()), ("_h2", LongType())]:
        schema = schema.add(name, kind)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            texts = pd.Series(batch.column(2).to_pylist(), dtype=object)
            for part in batches_of(texts):
                row, *values = _passages(texts.iloc[part].tolist(), ends, window, reach, known)
                row = pa.array(row + part.start)
                columns = [batch.column(0).take(row), batch.column(1).take(row), *map(pa.array, values)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    passages = staged(source.mapInArrow(digests, schema), "passage-digests")
    place = F.struct("_id", "_text_key", "_at")
    # Most digests occur once, so the places of the others are compared only then.
    digest = ["_h1", "_h2"]
    often = staged(passages.groupBy(*digest).count().where("count > 1").select(*digest), "repeated-digests")
    copies = staged(passages.join(often, digest), "repeated-passages")
    repeated = copies.groupBy(*digest).agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first != _last")
    # A passage that overlaps its own earliest occurrence leaves that one whole.
    own = F.col("_id").eqNullSafe(F.col("_first._id")) & (F.col("_text_key") == F.col("_first._text_key"))
    start = F.when(own, F.greatest("_at", F.col("_first._at") + F.col("_end") - F.col("_at"))).otherwise(F.col("_at"))
    later = (
        copies.join(repeated.drop("_last"), digest)
        .where(~place.eqNullSafe(F.col("_first")))
        # Ranges copied from one text, as far behind their source, belong together.
        .withColumn("_source", F.hash("_first._id", "_first._text_key", F.col("_first._at") - F.col("_at")))
        .groupBy("_id", "_text_key")
        .agg(F.collect_set(F.array("_source", start, F.col("_end"))).alias("_again"))
    )

    @F.pandas_udf("text string, removed array<array<int>>")
    def cut(texts: pd.Series, again: pd.Series) -> pd.DataFrame:
        rows = [_cut(t, a, ends, min_words) for t, a in zip(texts, again)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    left, right = keyed.alias("d"), staged(later, "passage-removals").alias("r")
    same = F.col(f"d.{doc_id}").eqNullSafe(F.col("r._id")) & F.col("d._text_key").eqNullSafe(F.col("r._text_key"))
    joined = left.join(right, same, "left").select("d.*", "r._again").drop("_text_key")
    return (
        # Called nondeterministic, or a later filter on the result would cut every text twice.
        joined.withColumn("_cut", cut.asNondeterministic()(F.col(text), F.col("_again")))
        .withColumn(text, F.col("_cut.text"))
        .withColumn("removed", F.col("_cut.removed"))
        .drop("_cut", "_again")
    )


class _WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = value = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")
        return value


def _units(text: str, ends: re.Pattern) -> Iterator[str]:
    """Parts of a text, each up to and with one of the ends."""
    at = 0
    for match in ends.finditer(text):
        yield text[at : match.end()]
        at = match.end()
    yield text[at:]


def _word_pattern(text: str) -> re.Pattern:
    return _CHARACTER_OR_WORD if not text.isascii() and _ANY_UNSPACED.search(text) else _WORD


def _passages(texts: list[str], ends: re.Pattern, window: int, reach: int, known: _WordHashes) -> tuple[np.ndarray, ...]:
    """Text number, word range ``[start, end)`` and two digests of each unit and each taken window."""
    if len(known) > KNOWN_WORDS:
        known.clear()
    words, unit_stops, unit_texts, text_starts = [], [], [], []
    for i, text in enumerate(texts):
        text_starts.append(len(words))
        word = _word_pattern(text)
        for unit in _units(text, ends):
            if found := unit.lower().split() if word is _WORD else word.findall(unit.lower()):
                words += map(known.__getitem__, found)
                unit_stops.append(len(words))
                unit_texts.append(i)
    first = np.array(words, np.uint64)
    second = (first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    sums, inverses = zip(*(_prefix_sums(h, m) for h, m in zip((first, second), _MULTIPLIERS)))

    def digest(k: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[k][end] - sums[k][start]) * inverses[k][start]

    stop, row = np.array(unit_stops, np.int64), np.array(unit_texts, np.int64)
    start = np.r_[0, stop][:-1]
    text_starts = np.array(text_starts, np.int64)
    if window and len(first) >= window + reach - 1:
        every = np.arange(len(first) - window + 1)
        taken = _least(digest(0, every, every + window), reach)
        # Windows are chosen among neighbours of the same text.
        owner = np.repeat(np.arange(len(texts)), np.diff(np.r_[text_starts, len(first)]))
        taken = np.unique(taken[owner[: len(taken)] == owner[window + reach - 2 :]])
        start, stop, row = np.r_[start, taken], np.r_[stop, taken + window], np.r_[row, owner[taken]]
    offset = text_starts[row]
    h1, h2 = (digest(k, start, stop).view(np.int64) for k in (0, 1))
    return row, (start - offset).astype(np.int32), (stop - offset).astype(np.int32), h1, h2


def _prefix_sums(hashes: np.ndarray, multiplier: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the hashes times rising powers, and the powers' inverses modulo 2**64."""
    powers, inverses = (np.full(len(hashes) + 1, m, np.uint64) for m in (multiplier, pow(multiplier, -1, 1 << 64)))
    powers[0] = inverses[0] = 1
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.multiply.accumulate(powers)[:-1], out=sums[1:])
    return sums, np.multiply.accumulate(inverses)


def _least(values: np.ndarray, reach: int) -> np.ndarray:
    """Place of the last smallest value among each ``reach`` consecutive ones."""
    n = len(values) - reach + 1
    least, at = values[:n].copy(), np.arange(n)
    for j in range(1, reach):
        lower = np.flatnonzero(values[j : n + j] <= least)
        least[lower] = values[lower + j]
        at[lower] = lower + j
    return at


def _runs(ranges: list[list[int]]) -> list[list[int]]:
    """Word ranges ``(source, start, end)`` joined where those of one source touch or overlap."""
    runs, last = [], None
    for source, start, end in sorted(ranges):
        if source == last and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        elif start < end:
            runs.append([start, end])
            last = source
    return runs


def _cut(text: str | None, again: np.ndarray | None, ends: re.Pattern, min_words: int) -> tuple:
    """Drop the long enough runs of words that the word ranges ``again`` cover from one text."""
    if text is None or again is None:
        return text, []
    again = np.stack(again).tolist()
    runs = [(start, end) for start, end in _runs(again) if end - start >= min_words]
    if not runs:
        return text, []
    # A word reaches to the next one; the first and last of a unit take its outer white space.
    starts, stops, at, word = [], [], 0, _word_pattern(text)
    for unit in _units(text, ends):
        if found := [at + match.start() for match in word.finditer(unit)]:
            starts += [at, *found[1:]]
            stops += [*found[1:], at + len(unit)]
        at += len(unit)
    covered = np.zeros(len(starts) + 2, np.int8)
    for start, end in runs:
        covered[start + 1 : end + 1] = 1
    # A repeated line or sentence that goes in part goes whole.
    before = np.cumsum(covered)
    for _, start, end in again:
        if start < end and before[end] > before[start]:
            covered[start + 1 : end + 1] = 1
    edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2).tolist()
    removed = [[starts[start], stops[end - 1]] for start, end in edges if end - start >= min_words]
    kept = zip([0] + [end for _, end in removed], [start for start, _ in removed] + [len(text)])
    return "".join(text[start:end] for start, end in kept), removed
