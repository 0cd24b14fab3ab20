"""Fill-in-the-middle training texts: the middle of a text moves behind its surroundings.

Cuts fall between tokens (runs of letters, or single other characters) at ranks
drawn from the document's id.  An indexable skip list over the tokens turns a
rank into a place in the text.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtraffic.llm.tokens import in_text_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1
EXPRESS = 8  # links of one lane that a link of the next one spans
BLOCK_CHARS = 1 << 20


class TokenList:
    """An indexable skip list over the tokens of a text.

    Each link carries its width in tokens and in code points.  The lowest lane
    has a link per token; a link of a higher lane spans ``EXPRESS`` links of
    the one below.
    """

    def __init__(self, text: str):
        chars = np.diff(_token_starts(text), append=len(text))
        self.lanes = [(np.ones(len(chars), np.int64), chars)]
        while len(self.lanes[-1][0]) > EXPRESS:
            first = np.arange(0, len(self.lanes[-1][0]), EXPRESS)
            self.lanes.append(tuple(np.add.reduceat(width, first) for width in self.lanes[-1]))

    def __len__(self) -> int:
        return len(self.lanes[0][0])

    def offset(self, rank: int) -> int:
        """Code points before the token of this rank (from 0; the number of tokens gives the text's length)."""
        link = tokens = chars = 0
        for units, widths in reversed(self.lanes):
            while link < len(units) and tokens + units[link] <= rank:
                tokens += int(units[link])
                chars += int(widths[link])
                link += 1
            link *= EXPRESS
        return chars


def _token_starts(text: str) -> np.ndarray:
    """First code point of each token: all but letters that follow a letter."""
    starts, before = [np.zeros(0, np.int64)], False
    for at in range(0, len(text), BLOCK_CHARS):
        points = np.frombuffer(text[at : at + BLOCK_CHARS].encode("utf-32-le"), np.uint32)
        lower = points | 32
        letter = (lower >= 97) & (lower <= 122) & (points < 128)
        starts.append(at + np.flatnonzero(~(letter & np.r_[before, letter[:-1]])))
        before = letter[-1]
    return np.concatenate(starts)


def rearranged(text: str | None, doc_id: object, seed: int = SEED) -> tuple[str, str, int, int | None, int | None]:
    """One text's training form: output, form, tokens, and code points of prefix and middle (none if plain)."""
    text = text or ""
    tokens = TokenList(text)
    n = len(tokens)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", n, None, None
    start, end = (tokens.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, len(prefix), len(middle)
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, len(prefix), len(middle)


def with_middle_last(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", name: str = "fim", seed: int = SEED
) -> DataFrame:
    """Add a struct ``name`` with each whole text's training form.

    * ``output``: the text to train on
    * ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``
    * ``n``: tokens of the text
    * ``prefix_chars``, ``middle_chars``: code points of both parts, null if plain

    Every part follows its mark ``<P>``, ``<S>`` or ``<M>``.  A tenth of the
    texts, empty ones and those that already hold a mark stay plain.  The id and
    ``seed`` alone decide the draw, so repeated rows agree; a null id draws like
    an empty one, and a null text is empty.  All other columns stay; one called
    ``name`` is replaced.
    """

    @F.pandas_udf("output string, form string, n long, prefix_chars long, middle_chars long")
    def forms(texts: pd.Series, ids: pd.Series) -> pd.DataFrame:
        rows = [rearranged(t, i, seed) for t, i in zip(texts, ids)]
        columns = ["output", "form", "n", "prefix_chars", "middle_chars"]
        return pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # As text, or ids would reach Python as fractions where some are null.
    key = F.col(doc_id).cast("string")
    # Called nondeterministic, or each field read later would cut every text again.
    return in_text_batches(docs).withColumn(name, forms.asNondeterministic()(F.col(text), key))


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1), "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[0], parts[2], parts[1]))
        .when(form == "spm", F.concat(parts[1], parts[2], parts[0]))
        .otherwise(output)
    )
