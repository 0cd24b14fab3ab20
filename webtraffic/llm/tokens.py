"""Byte-level BPE ids of whole texts, and the exact length histogram built on them."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtraffic.session import staged

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Looking ahead only matters in runs of white space.  Without that rule the
# pattern needs no backtracking, which makes encoding a third faster.
SINGLE_SPACED_PATTERN = PATTERN.replace(r"|\s+(?!\S)", "")
SPACE_RUNS = ("  ", "\n\n", " \n", "\n ")
TEXT_ROWS = 1000
OTHER_SPACES = "\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # The file writes printable bytes as themselves and the others as code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    known = {"".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]}
    return {
        bytes(byte_of[c] for c in token): rank
        for token, rank in model["vocab"].items()
        if len(token) == 1 or token in known
    }


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        ranks = _ranks(path)
        self._any = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._single_spaced = tiktoken.Encoding(
            "single-spaced", pat_str=SINGLE_SPACED_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; a null text is empty."""
        if not text:
            return b""
        spaced = any(run in text for run in SPACE_RUNS) or any(space in text for space in OTHER_SPACES)
        return array("I", (self._any if spaced else self._single_spaced).encode_ordinary(text)).tobytes()


def in_text_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts will reach Python in batches of at most ``TEXT_ROWS`` rows.

    Spark's usual batch of 10,000 rows is meant for short values.  The limit is
    a setting of the session and stays; a smaller one is left as it is.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXT_ROWS:
        conf.set(name, TEXT_ROWS)
    return docs


def batches_of(texts: pd.Series, length: int = 2_000_000) -> Iterator[slice]:
    """Consecutive texts of about ``length`` characters together, one longer text alone."""
    size = texts.str.len().fillna(0).to_numpy().cumsum()
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + length, "right")))
        yield slice(start, end)
        start = end


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path)


def token_lengths(docs: DataFrame, text: str = "text", vocabulary: str | None = None, name: str = "n_tokens") -> DataFrame:
    """Add the number of ids of each whole text (null or empty: 0)."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(path).encode
        return pd.Series([len(encode(t)) // 4 for t in texts], dtype="int64")

    # Called nondeterministic, or a later filter on the length would encode every text twice.
    return in_text_batches(docs).withColumn(name, count.asNondeterministic()(F.col(text)))


def length_histogram(lengths: DataFrame, length: str = "n_tokens", bin_width: int = 1024) -> DataFrame:
    """Totals of a corpus under every context limit, from the exact histogram of document lengths.

    Returns one row per distinct length, which is also a context limit:

    * ``documents``: documents of exactly this length
    * ``documents_at_least``, ``tokens_at_least``: suffix sums over this length and longer ones
    * ``share_at_most``: share of documents up to this length, so the q-quantile of
      the lengths is the smallest length whose share reaches q
    * ``tokens_truncated``: tokens left when every document is cut to this length

    Between two listed lengths ``tokens_truncated`` grows by ``documents_at_least``
    of the longer one per token.  Null lengths are left out; an empty table
    gives no rows.  Documents are summed before the shuffle, and suffix sums run
    per bin of lengths on top of the bins' own totals, so no task holds more
    than ``bin_width`` lengths.
    """
    # Written once: both the bins and the rows below read it, and texts are encoded for it.
    counts = staged(
        lengths.select(F.col(length).cast("long").alias("n_tokens"))
        .where(F.col("n_tokens").isNotNull())
        .groupBy("n_tokens")
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("_bin", F.floor(F.col("n_tokens") / bin_width)),
        "length-histogram",
    )
    longer = Window.orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    bins = (
        counts.groupBy("_bin")
        .agg(F.sum("documents").alias("_d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("_t"))
        .select(
            "_bin",
            F.coalesce(F.sum("_d").over(longer), F.lit(0)).alias("_docs_above"),
            F.coalesce(F.sum("_t").over(longer), F.lit(0)).alias("_tokens_above"),
            F.sum("_d").over(everywhere).alias("_docs"),
            F.sum("_t").over(everywhere).alias("_tokens"),
        )
    )
    within = Window.partitionBy("_bin").orderBy(F.desc("n_tokens"))
    at_least = F.sum("documents").over(within) + F.col("_docs_above")
    tokens_at_least = F.sum(F.col("documents") * F.col("n_tokens")).over(within) + F.col("_tokens_above")
    return (
        counts.join(bins, "_bin")
        .withColumn("documents_at_least", at_least)
        .withColumn("tokens_at_least", tokens_at_least)
        .select(
            "n_tokens",
            "documents",
            "documents_at_least",
            "tokens_at_least",
            (1 - (F.col("documents_at_least") - F.col("documents")) / F.col("_docs")).alias("share_at_most"),
            (
                F.col("_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("documents_at_least")
            ).alias("tokens_truncated"),
        )
    )
