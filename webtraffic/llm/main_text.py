"""Main text of web pages: boosted trees score every block node, and a tree-wide choice keeps the article.

Training pages come from ``sample_pages``, so the model needs no labelled crawl
and is the same on every run.
"""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.llm import boosting, dom, sample_pages
from webtraffic.llm.tokens import in_text_batches

TRAINING_PAGES = 1000


@lru_cache(maxsize=2)
def model(pages: int = TRAINING_PAGES, seed: int = 42) -> boosting.BoostedTrees:
    """Trees trained on ``pages`` generated pages."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        nodes = dom.parse(sample_pages.page(rng))
        rows.append(dom.features(nodes))
        labels += [node.marked for node in nodes]
    return boosting.fit(np.concatenate(rows), np.array(labels, float))


def extract(pages: list[str | None], trees: boosting.BoostedTrees) -> list[str]:
    """Main text of each page, one line per block; empty for a page without any."""
    parsed = [dom.parse(page or "") for page in pages]
    if not parsed:
        return []
    scores = trees.log_odds(np.concatenate([dom.features(nodes) for nodes in parsed]))
    parts = np.split(scores, np.cumsum([len(nodes) for nodes in parsed])[:-1])
    return ["\n".join(dom.blocks(nodes, dom.decode(nodes, part))) for nodes, part in zip(parsed, parts)]


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each whole page.

    Blocks follow each other in page order, one per line, with white space
    inside a block collapsed and character references decoded.  Null, empty and
    unreadable pages give an empty text.
    """
    trees = model()

    @F.pandas_udf("string")
    def main_text(values: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(values), 256):
            out += extract(values.iloc[start : start + 256].tolist(), trees)
        return pd.Series(out, dtype=object)

    return in_text_batches(pages).withColumn(name, main_text(F.col(html)))
