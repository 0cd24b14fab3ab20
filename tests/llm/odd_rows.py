"""Small made-up document tables for the tests of this folder."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string, shard int"


def prose(rng: random.Random, words: int) -> str:
    """Invented words; no two calls give the same text."""
    syllables = ["ta", "re", "mo", "lin", "sor", "ek", "ul", "vi", "ña", "dé"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, sources=None):
    """One row per text with columns whose names operators also use."""
    rows = [
        (i, t, None, sources[i] if sources else f"s{i % 3}", None if t is None else len(t), "kept", 7)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(rng: random.Random) -> list:
    """Null, empty, blank, tiny, repeated and very long texts."""
    long = prose(rng, 30_000)
    same = prose(rng, 60)
    return [None, "", " ", "\n\n", "x", same, same, None, long, "Ünï  cödé\t…", same.upper()]
