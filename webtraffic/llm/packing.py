"""Packing documents into training sequences of several context sizes.

Documents are routed to tiers by their number of ids: each goes to the
shortest tier that holds it.  A window of a tier is filled with documents of
that tier and then of shorter ones, the longest that fits first; a last gap
takes the head of a short document, whose rest goes back to its tier.  Every
task packs the documents it reads, so nothing is shuffled.  No window needs
padding: the few ids left at a task's end are cut into powers of two.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.llm.tokens import batches_of, default_vocabulary, encoder, in_text_batches

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 16_384
END_OF_DOCUMENT = 1
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step_group long"
)


class Packer:
    """Packs pieces ``(length, serial, document, start)``; finished rows gather in ``rows``."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.first_id = self.next_id = first_id
        self.waiting: dict[int, list[tuple]] = {tier: [] for tier in self.tiers}  # each sorted by length
        self.tokens = dict.fromkeys(self.tiers, 0)
        self.serial = 0
        self.rows: list[tuple] = []
        self.made: dict[int, int] = defaultdict(int)

    def add(self, document: tuple) -> None:
        """Cut full windows of the longest tier off a document; the rest waits in its own tier."""
        longest, n = self.tiers[-1], document[2]
        for start in range(0, n - longest + 1, longest):
            self._emit(longest, [(longest, 0, document, start)])
        self._wait(document, n - n % longest, n % longest)

    def pack(self) -> None:
        """Fill windows, long tiers first, from documents of the tier and of shorter ones."""
        for window in reversed(self.tiers):
            usable = [tier for tier in reversed(self.tiers) if tier <= window]
            while self.waiting[window] and sum(self.tokens[tier] for tier in usable) >= window:
                self._emit(window, self._fill(window, usable))

    def finish(self) -> None:
        """Cut the last waiting ids, fewer than two long windows, into windows of powers of two."""
        window, usable = self.tiers[-1], self.tiers[::-1]
        while left := sum(self.tokens.values()):
            while window > left:
                window //= 2
            self._emit(window, self._fill(window, usable))

    def _wait(self, document: tuple, start: int, length: int) -> None:
        if length:
            tier = self.tiers[bisect_left(self.tiers, length)]
            self.serial += 1
            insort(self.waiting[tier], (length, self.serial, document, start))
            self.tokens[tier] += length

    def _fill(self, gap: int, usable: list[int]) -> list[tuple]:
        """Whole documents, the longest that fits first; a last gap takes the head of the shortest one."""
        pieces = []
        while gap:
            fits = ((tier, bisect_left(self.waiting[tier], (gap + 1,)) - 1) for tier in usable)
            tier, index = next((x for x in fits if x[1] >= 0), (None, 0))
            tier = tier or next(tier for tier in reversed(usable) if self.waiting[tier])
            length, _, document, start = self.waiting[tier].pop(index)
            self.tokens[tier] -= length
            pieces.append((min(gap, length), 0, document, start))
            self._wait(document, start + pieces[-1][0], length - pieces[-1][0])
            gap -= pieces[-1][0]
        return pieces

    def _emit(self, window: int, pieces: list[tuple]) -> None:
        """Write one full window; a step group holds ``step_tokens`` ids in windows of one size."""
        group = self.made[window] * window // self.step_tokens
        self.made[window] += 1
        offset = 0
        for length, _, (doc_id, ids, doc_tokens), start in pieces:
            part = ids[4 * start : 4 * (start + length)]
            step = self.first_id + (group << 12) + window.bit_length()
            self.rows.append((doc_id, start, length, part, doc_tokens, self.next_id, offset, window, step))
            offset += length
        self.next_id += 1


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    vocabulary: str | None = None,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pack all documents into full windows of the ``tiers``, which are powers of two.

    A document is the ids of its whole text followed by ``END_OF_DOCUMENT``; a
    null or empty text is that id alone.  Returns one row per piece: the
    document and the piece's place in it (``start``, ``length``), its ``ids``
    (little-endian unsigned 32-bit), the document's length with the end id,
    the piece's place in its sequence (``sequence_id``, ``offset``), the
    sequence's size ``window`` and its ``step_group``: windows of one size that
    together hold ``step_tokens`` ids, so that training steps cost the same.
    Repeated rows are packed once each.  An empty table gives no rows.
    """
    path = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 36)
        encode = encoder(path).encode
        end = END_OF_DOCUMENT.to_bytes(4, "little")

        def rows() -> pd.DataFrame:
            out, packer.rows = packer.rows, []
            return pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for part in batches_of(batch["text"]):
                for key, text in zip(batch["doc_id"].iloc[part].tolist(), batch["text"].iloc[part].tolist()):
                    ids = encode(text) + end
                    packer.add((None if key != key else key, ids, len(ids) // 4))
                packer.pack()
                yield rows()
        packer.finish()
        yield rows()

    wanted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return in_text_batches(wanted).mapInPandas(pack, SCHEMA)
