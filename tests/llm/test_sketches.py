import random

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents, odd_texts, prose
from tests.llm.test_collocations import UPPER
from webtraffic.llm.sketches import near_duplicate_sets


def _sets(texts, n):
    for text in texts:
        words = (text or "").translate(UPPER)
        for space in "\t\n\v\f\r":
            words = words.replace(space, " ")
        words = [w for w in words.split(" ") if w]
        yield {" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _groups(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def _texts(rng):
    """Odd texts, chains of edited copies, and documents that share a long passage only."""
    texts = odd_texts(rng) + [prose(rng, 3)] * 2 + ["a\0 b c d e", "a b c d e"]
    quoted = prose(rng, 80)
    for length in (6, 20, 60, 150, 400):
        for _ in range(4):
            words = prose(rng, length).split()
            for _ in range(6):
                texts.append(" ".join(words))
                for _ in range(max(1, length // 60)):
                    words[rng.randrange(length)] = prose(rng, 1)
    texts += [f"{prose(rng, 60)} {quoted} {prose(rng, 60)}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("words,percent,cell_bytes", [(4, 80, 1 << 23), (5, 80, 2000), (4, 60, 2000)])
def test_groups_equal_a_comparison_of_all_pairs(spark, words, percent, cell_bytes):
    """Also where cells are cut into blocks of a few sets."""
    texts = _texts(random.Random(words))
    sets = list(_sets(texts, words))
    out = sorted(near_duplicate_sets(documents(spark, texts), words=words, min_percent=percent, cell_bytes=cell_bytes).collect())
    assert [r.n_shingles for r in out] == [len(s) for s in sets]
    assert [r.component_id for r in out] == _groups(sets, percent)


def test_rows_without_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b c", "a b c", None, "a b c"])
    rows = near_duplicate_sets(docs.withColumn("doc_id", F.when(F.col("doc_id") == 1, 1))).collect()
    assert sorted(str(r.component_id) for r in rows) == ["1", "1", "1", "None"]
    assert near_duplicate_sets(docs.limit(0)).count() == 0
