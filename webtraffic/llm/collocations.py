"""Phrases whose words occur together far more often than chance, per language.

Every sequence of words is hashed, the shuffle adds up equal fingerprints, and
each keeps a pointer to one document that holds it.  Only frequent phrases are
then read from those documents as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtraffic.llm.rolling import BASES, Windows, Words, byte_classes, hashed_words, mixed
from webtraffic.llm.tokens import batches_of, in_text_batches
from webtraffic.operators.joins import lookup_join
from webtraffic.session import BROADCAST_MAX_ROWS, staged

BLANKS = b" \t"
BREAKS = b".,;:!?\n\v\f\r"
NO_GROUP = "und"
MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
HELD_ROWS = 1 << 21  # fingerprints a task adds up before it sends them on
MAX_FILTER_BITS = 27
CHECK_BITS = 20
SPREAD = 64
_CLASSES = byte_classes(BLANKS, BREAKS)


class _Filter:
    """A bitmap of bounded size over fingerprints: finds all that are in it and few others."""

    def __init__(self, frequent: DataFrame):
        self.bits = min(MAX_FILTER_BITS, max(10, (16 * frequent.count()).bit_length()))
        slots = frequent.select(F.shiftrightunsigned("hash", 64 - self.bits).alias("slot"))
        filled = slots.groupBy(F.expr("slot div 64").alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("set")
        ).toPandas()
        words = np.zeros(1 << (self.bits - 6), np.int64)
        words[filled["word"].to_numpy(np.int64)] = filled["set"].to_numpy(np.int64)
        self.words = words.view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


class _Phrases:
    """Fingerprints of the word sequences of some texts; equal phrases of two groups differ."""

    def __init__(self, texts: list, groups: list, hash_bits: int):
        self.words = hashed_words(texts, _CLASSES, BASES)
        known = {g: int.from_bytes(blake2b(g.encode(), digest_size=8).digest(), "little") for g in set(groups)}
        self.group = np.array([known[g] for g in groups], np.uint64)
        self.windows = [Windows(hashes, base) for hashes, base in zip(self.words.hashes, reversed(BASES))]
        self.drop = np.uint64(64 - hash_bits)

    def starts(self, n: int) -> np.ndarray:
        """First words of the sequences of ``n`` words that lie within a piece."""
        piece = self.words.piece
        if n < 2:
            return np.arange(len(piece))
        return np.flatnonzero(piece[: 1 - n] == piece[n - 1 :])

    def _mixed(self, start: np.ndarray, n: int, which: int) -> np.ndarray:
        return mixed(self.windows[which](start, start + n) ^ self.group[self.words.text[start]])

    def hashes(self, start: np.ndarray, n: int) -> np.ndarray:
        return self._mixed(start, n, 0) >> self.drop << self.drop

    def checks(self, start: np.ndarray, n: int) -> np.ndarray:
        """A second, short hash, whose sum over all occurrences fits a long."""
        return (self._mixed(start, n, 1) >> np.uint64(64 - CHECK_BITS)).view(np.int64)


def _spelled(text: str, words: Words, start: np.ndarray, n: int) -> list[str]:
    """The sequences of ``n`` words of one text that begin at these words, joined by spaces."""
    if not len(start):
        return []
    data = text.encode().lower()
    return [b" ".join(data[words.start[j] : words.end[j]] for j in range(i, i + n)).decode() for i in start.tolist()]


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Counts and checks added up by fingerprint, with the smallest pointer."""
    hashes, count, check, pointer = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else order
    if not len(first):
        return hashes, count, check, pointer
    return (
        hashes[first],
        np.add.reduceat(count[order], first),
        np.add.reduceat(check[order], first),
        np.minimum.reduceat(pointer[order], first),
    )


def _frequent(
    docs: DataFrame, lengths: range, min_count: int, hash_bits: int, part: int = 0, frequent: _Filter | None = None
) -> DataFrame:
    """Sequences of these lengths that occur often: ``hash``, ``count``, ``check`` and ``pointer``.

    With ``frequent``, only sequences are counted whose parts of ``part`` words
    are all in it: no others can be frequent.  Length 0 stands for a group's words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            columns = [pa.array(c.view(np.int64)) for c in rows]
            return pa.RecordBatch.from_arrays(columns, names=["hash", "count", "check", "pointer"])

        held, n_held = [], 0
        for batch in batches:
            texts = pd.Series(batch.column("text").to_pylist(), dtype=object)
            groups, pointers = batch.column("group").to_pylist(), batch.column("pointer").to_numpy()
            for some in batches_of(texts):
                phrases = _Phrases(texts.iloc[some].tolist(), groups[some], hash_bits)
                pointer = pointers[some][phrases.words.text]
                if frequent is not None:
                    often = np.zeros(len(pointer) + 1, bool)
                    start = phrases.starts(part)
                    often[start] = frequent(phrases.hashes(start, part))
                    missing = np.r_[0, np.cumsum(~often)]
                for n in lengths:
                    start = phrases.starts(n)
                    if frequent is not None:
                        start = start[missing[start + n - part + 1] == missing[start]]
                    if len(start):
                        once = np.ones(len(start), np.int64)
                        held.append(_summed([(phrases.hashes(start, n), once, phrases.checks(start, n), pointer[start])]))
                        n_held += len(held[-1][0])
            if n_held > HELD_ROWS:
                held = [_summed(held)]
                n_held = len(held[0][0])
                if n_held > HELD_ROWS * 3 // 4:
                    yield sent(held[0])
                    held, n_held = [], 0
        if held:
            yield sent(_summed(held))

    counts = docs.mapInArrow(count, "hash long, count long, check long, pointer long")
    return staged(
        counts.groupBy("hash")
        .agg(F.sum("count").alias("count"), F.sum("check").alias("check"), F.min("pointer").alias("pointer"))
        .where(F.col("count") >= min_count),
        "frequent-fingerprints",
    )


def _plain(rows: pd.DataFrame) -> pd.DataFrame:
    """Text columns as plain objects: Arrow refuses those in several chunks."""
    return rows.astype({"group": object, "phrase": object})


def _texts_of(docs: DataFrame, found: DataFrame, max_words: int, hash_bits: int) -> DataFrame:
    """The text of each fingerprint from the document it points to, and whether all its occurrences have that text."""
    wanted = staged(
        found.groupBy("pointer").agg(F.collect_list(F.struct("hash", "count", "check")).alias("wanted")), "phrase-pointers"
    )

    columns = ["group", "phrase", "words", "count", "hash", "same"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, group, wanted in zip(batch["text"], batch["group"], batch["wanted"]):
                asked = {row["hash"]: (row["count"], row["check"]) for row in wanted}
                phrases, hashes_asked = _Phrases([text], [group], hash_bits), np.array(list(asked), np.int64)
                for n in range(max_words + 1):
                    start = phrases.starts(n)
                    hashes, first = np.unique(phrases.hashes(start, n).view(np.int64), return_index=True)
                    here = np.isin(hashes, hashes_asked)
                    start = start[first[here]]
                    found = zip(hashes[here].tolist(), _spelled(text, phrases.words, start, n), phrases.checks(start, n).tolist())
                    for value, phrase, own in found:
                        count, check = asked[value]
                        rows.append((group, phrase, n, count, value, own * count == check))
            yield _plain(pd.DataFrame(rows, columns=columns))

    small = BROADCAST_MAX_ROWS if found.count() <= BROADCAST_MAX_ROWS else 0
    joined = lookup_join(docs, wanted.withColumnRenamed("pointer", "_pointer"), "pointer", "_pointer", "inner", small)
    texts = joined.select("text", "group", "wanted").mapInPandas(
        read, "group string, phrase string, words int, count long, hash long, same boolean"
    )
    return staged(texts, "frequent-phrases")


def _counted_as_text(docs: DataFrame, disputed: DataFrame, max_words: int, min_count: int, hash_bits: int) -> DataFrame:
    """Frequent phrases among those whose fingerprint stands for several, counted by their words."""
    suspect = _Filter(disputed)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, group in zip(batch["text"], batch["group"]):
                phrases = _Phrases([text], [group], hash_bits)
                for n in range(max_words + 1):
                    start = phrases.starts(n)
                    hashes = phrases.hashes(start, n)
                    hit = suspect(hashes)
                    phrase = _spelled(text, phrases.words, start[hit], n)
                    rows = {"group": group, "phrase": phrase, "words": n, "hash": hashes[hit].view(np.int64)}
                    yield _plain(pd.DataFrame(rows))

    found = docs.select("text", "group").mapInPandas(read, "group string, phrase string, words int, hash long")
    return (
        found.join(disputed.select("hash").distinct(), "hash", "left_semi")
        .groupBy("group", "phrase", "words")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
    )


def frequent_phrases(
    docs: DataFrame,
    text: str = "text",
    group: str = "lang",
    doc_id: str = "doc_id",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    hash_bits: int = 64,
) -> DataFrame:
    """Phrases of 1 to ``max_words`` words that occur ``min_count`` times or more in a group, with exact counts.

    Returns ``group`` (null: ``und``), ``phrase``, ``words`` and ``count``.  The
    empty phrase counts all words of a group.  A-Z count as lower case, words end
    at spaces and tabs, and no phrase reaches over ``. , ; : ! ?`` or a line end.
    Null texts hold no words; ids may be null or repeat.

    Longer phrases are only counted where all their words, then all their word
    pairs, are frequent.  Fingerprints carry a second hash, summed over all
    occurrences.  If the sum does not fit the text found, phrases share a
    fingerprint, and these are counted by their words.  ``hash_bits`` is for
    trying that out.
    """
    group_name = F.coalesce(F.col(group), F.lit(NO_GROUP))
    # Four bytes: a pointer that several documents share only means that all of them are read.
    pointer = F.hash(doc_id, text).cast("long") + 2**31
    source = in_text_batches(docs).where(F.col(text).isNotNull()).select(
        F.col(text).alias("text"), group_name.alias("group"), pointer.alias("pointer")
    )
    found = single = _frequent(source, range(2), min_count, hash_bits)
    if max_words > 1:
        pairs = _frequent(source, range(2, 3), min_count, hash_bits, 1, _Filter(single))
        found = found.union(pairs)
    if max_words > 2:
        found = found.union(_frequent(source, range(3, max_words + 1), min_count, hash_bits, 2, _Filter(pairs)))
    texts = _texts_of(source, found, max_words, hash_bits)
    disputed = staged(texts.where("not same").select("hash").distinct(), "shared-fingerprints")
    columns = ["group", "phrase", "words", "count"]
    if disputed.isEmpty():
        return texts.select(columns).distinct()
    sure = texts.join(disputed, "hash", "left_anti").select(columns).distinct()
    return sure.union(_counted_as_text(source, disputed, max_words, min_count, hash_bits).select(columns))


def collocations(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """Rank the phrases of two words and more by how much oftener they occur than chance.

    Takes the result of :func:`frequent_phrases`.  A phrase that occurs ``a``
    times among ``n`` words is cut in two after each of its words; with ``l``
    and ``r`` occurrences of the two parts it scores ``1000 * a * n / (l * r)``,
    rounded down.  The cut with the lowest score counts, the first of several.
    A phrase goes if a longer one holds it each time.  Returns each group's
    first ``top``: ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    phrases = staged(phrases, "phrases")
    count = phrases.select("group", "phrase", "count")
    long = phrases.where("words > 1")
    part = "array_join(slice(split(phrase, ' ', -1), {}, {}), ' ')"
    cuts = (
        long.select("group", "phrase", "words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
        .withColumn("first", F.expr(part.format(1, "k")))
        .withColumn("rest", F.expr(part.format("k + 1", "words - k")))
        .join(count.toDF("group", "first", "l"), ["group", "first"])
        .join(count.toDF("group", "rest", "r"), ["group", "rest"])
        .join(F.broadcast(count.where("phrase = ''").select("group", F.col("count").alias("n"))), "group")
    )
    # The product may pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = cuts.groupBy("group", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut")
    )
    inner = (
        long.where("words > 2")
        .select("group", "phrase", "words", "count", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
        .select("*", F.explode(F.expr("sequence(1, words - size + 1)")).alias("at"))
        .select("group", F.expr(part.format("at", "size")).alias("phrase"), F.col("count").alias("held"))
    )
    kept = lowest.join(inner, (lowest["group"] == inner["group"]) & (lowest["phrase"] == inner["phrase"])
                       & (F.col("cut.a") <= inner["held"]), "left_anti")
    order = [F.desc("cut.score"), F.desc("cut.a"), "phrase"]
    # First within parts of a group, so that no task sorts a whole one.
    some = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*order)
    first = kept.withColumn("_place", F.row_number().over(some)).where(F.col("_place") <= top)
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)))
        .where(F.col("rank") <= top)
        .select("group", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
    )
