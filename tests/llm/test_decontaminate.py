import random
import re
import tracemalloc

import pytest

from tests.llm.odd_rows import documents, odd_texts, prose
from webtraffic.llm.decontaminate import WindowSet, benchmark_hits, without_spans


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text, items):
    """Hit words and items, by comparing every window with every place."""
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.update([item_id] if item_id is not None else [])
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 800])
def test_hits_equal_a_plain_search(spark, pass_bytes):
    rng = random.Random(7)
    items = [(i, prose(rng, 25)) for i in range(12)] + [(20, None), (21, " - "), (22, "ta ta ta"), (23, "Solo!")]
    items += [(24, items[0][1]), (None, items[1][1]), (None, prose(rng, 25))]
    texts = odd_texts(rng)
    for _ in range(40):
        item = _words(rng.choice(items[:12])[1])
        start, length = rng.randrange(16), rng.randint(8, 14)
        words = prose(rng, 40).split()
        words[20:20] = item[start : start + length]
        texts.append(rng.choice([" ", "-", ".\n"]).join(words).title())
    texts += ["solo", "ta, ta; TA", items[3][1] + " " + items[4][1], items[-1][1], items[-1][1] + " " + items[2][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_hits(documents(spark, texts).withColumnRenamed("hits", "other"), benchmark, pass_bytes=pass_bytes)
    cut = {r.doc_id: r.text for r in without_spans(found).collect()}
    for r in found.collect():
        n_words, hit, owners = _expected(texts[r.doc_id], items)
        assert r.hits.n_words == n_words
        assert {w for start, end in r.hits.spans for w in range(start, end)} == hit
        assert r.hits["items"] == owners
        left = [w for i, w in enumerate(_words(texts[r.doc_id])) if i not in hit]
        assert _words(cut[r.doc_id]) == left
        if not hit:
            assert cut[r.doc_id] == texts[r.doc_id]


def test_empty_tables(spark):
    docs = documents(spark, ["one", None]).drop("hits")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [(r.hits.n_words, r.hits.spans) for r in benchmark_hits(docs, benchmark).collect()] == [(1, []), (0, [])]
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_a_large_benchmark_is_indexed_in_bounded_memory():
    rng = random.Random(4)
    words = [prose(rng, 1) for _ in range(5000)]
    items = [(i, " ".join(rng.choices(words, k=100))) for i in range(10_000)]
    size = sum(len(text.encode()) for _, text in items)
    tracemalloc.start()
    found = WindowSet(items, 10)
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(len(hashes) for _, hashes, _ in found.lengths) == 10_000 * 91
    assert held < 6 * size and peak < 20 * size
