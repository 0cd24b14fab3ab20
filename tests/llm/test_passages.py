"""Listed passages against a plain search over small made-up texts."""

import re
from collections import Counter, defaultdict

from tests.llm.odd_rows import documents
from webtraffic.llm import passages

TEXTS = [
    "All rights reserved.\nA text of its own. Read more!",
    "Something else. all  rights\treserved.\r\n\r\nRead more! Read more!",
    "Only here. Only here. Only here.",
    "吾輩は猫である。名前はまだ無い。",
    "名前はまだ無い。Ok",
    "ok\n \n\t\n.",
    "",
    " \n ",
    None,
    "No end",
    "Version 1.5 is out? No end",
]


def plain_search(texts, min_words=1):
    held, places = defaultdict(set), []
    for i, text in enumerate(texts):
        for at, unit in enumerate(re.split(passages.BREAKS, text or "")):
            words = unit.lower().split()
            if len(words) >= max(min_words, 1):
                held[tuple(words)].add(i)
                places.append((i, at, unit, words))
    return Counter(
        (i, at, unit, len(words), len(ids), min(ids))
        for i, at, unit, words in places
        if len(ids := held[tuple(words)]) > 1
    )


def test_passages_of_several_texts_are_listed_wherever_they_stand(spark):
    columns = ["doc_id", "position", "passage", "n_words", "documents", "first_doc_id"]
    for min_words in (1, 3):
        found = passages.repeated_passages(documents(spark, TEXTS), min_words=min_words).select(columns)
        want = plain_search(TEXTS, min_words)
        assert want and Counter(map(tuple, found.collect())) == want


def test_hot_passages_are_found_without_a_broadcast(spark, monkeypatch):
    texts = [f"Share this page.\nText {i} of {i % 7}. Part {i % 5}." for i in range(300)]
    monkeypatch.setattr(passages.lookup_join, "__defaults__", ("left", 0, 64, False))
    found = passages.repeated_passages(documents(spark, texts))
    assert Counter((r.doc_id, r.position, r.documents) for r in found.collect()) == Counter(
        (i, at, n) for i, at, _, _, n, _ in plain_search(texts).elements()
    )


def test_rows_that_share_an_id_are_one_document(spark):
    rows = [(1, "Same line"), (1, "Same line"), (None, "Other line"), (None, "Other line"), (2, "New\nThird line"), (None, "Third line")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.passage, r.documents, r.first_doc_id) for r in found.collect()) == [
        (0, "Third line", 2, 2), (2, "Third line", 2, 2)
    ]
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
