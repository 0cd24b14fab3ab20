import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.odd_rows import odd_texts, prose
from webtraffic.llm.collocations import collocations, frequent_phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _counts(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(UPPER)):
            words = [w for w in re.split("[ \t]", piece) if w]
            counts[lang or "und"][""] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def _ranked(counts, least, top):
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and " " in p}
        rows = []
        for phrase, a in found.items():
            if any(b >= a and f" {phrase} " in f" {longer} " and longer != phrase for longer, b in found.items()):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1000 * a * f[""] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            rows.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, f[""], -score))
    return sorted(result)


def _rows():
    rng = random.Random(8)
    words = prose(rng, 14).split() + ["Über", "a\0", "a", "\x1fb"]
    fixed = [" ".join(rng.choices(words, k=6)) for _ in range(5)]
    rows = [(text, "xx") for text in odd_texts(rng)]
    for _ in range(300):
        text = " ".join(rng.choices([*words, *fixed, ", ", "\t", "\n", "!"], k=rng.randint(0, 30)))
        rows.append((text, rng.choice(["xx", "xx", "yy", None, ""])))
    return rows


@pytest.mark.parametrize("hash_bits", [64, 9])
def test_phrases_equal_a_plain_count(spark, hash_bits):
    """With 9 bits nearly all phrases share their fingerprint with others."""
    rows = _rows()
    docs = spark.createDataFrame([(i % 50 or None, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    found = frequent_phrases(docs.repartition(3), min_count=12, hash_bits=hash_bits).collect()
    wanted = {
        (lang, phrase): n for lang, f in _counts([(t, "und" if g is None else g or "-") for t, g in rows]).items()
        for phrase, n in f.items() if n >= 12
    }
    assert {(r.group or "-", r.phrase): r["count"] for r in found} == wanted
    assert len(found) == len(wanted)
    assert all(r.words == (r.phrase.count(" ") + 1 if r.phrase else 0) for r in found)


def test_ranks_equal_a_plain_ranking(spark):
    rows = [(t, g or None) for t, g in _rows()]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    ranked = collocations(frequent_phrases(docs, min_count=12), top=25)
    assert sorted(map(tuple, ranked.collect())) == _ranked(_counts(rows), 12, 25)


def test_large_counts_are_exact_and_no_rows_give_none(spark):
    n, a = 10**14 + 7, 10**12 + 3
    rows = [("xx", "", 0, n), ("xx", "a b", 2, a), ("xx", "a", 1, a + 1), ("xx", "b", 1, a + 2)]
    phrases = spark.createDataFrame(rows, "group string, phrase string, words int, count long")
    assert collocations(phrases).first().score == 1000 * a * n // ((a + 1) * (a + 2))
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations(frequent_phrases(docs)).count() == 0
