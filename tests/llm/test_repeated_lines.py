import random

from tests.llm.odd_rows import documents, odd_texts, prose
from webtraffic.llm.repeated_lines import remove_repeated_lines


def test_later_passages_go_and_everything_else_stays(spark):
    rng = random.Random(8)
    passage, half, other = prose(rng, 60), prose(rng, 20), prose(rng, 20)
    texts = [
        prose(rng, 50) + "\n" + passage,
        passage.upper() + "\n" + prose(rng, 10),
        "start\n" + passage.replace(" ", "  ") + "\n\n" + prose(rng, 40) + "\n" + passage,
        half + "\n" + other + "\nend",
        "x\n" + half + "\n\n" + other,
        half + "\nnew\n" + other,
        "ta\n" * 3,
    ]
    texts += odd_texts(rng)
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    changed = {i for i, r in rows.items() if r.text != texts[i]}
    long = len(texts) - len(odd_texts(random.Random(0)))
    assert changed == {1, 2, 4, long + 6, long + 10}
    assert rows[1].text == texts[1].split("\n")[1]
    assert rows[2].text == "\n".join(texts[2].split("\n")[i] for i in (0, 2, 3)) + "\n"
    assert rows[4].text == "x\n"
    for i, r in rows.items():
        assert (r.source, r.hits, r.shard) == (f"s{i % 3}", "kept", 7)
        left = texts[i]
        for start, end in reversed(r.removed):
            left = left[:start] + left[end:]
        assert r.text == left


def test_passages_inside_paragraphs_go(spark):
    rng = random.Random(10)
    sentences = [prose(rng, n) + end for n, end in [(12, ". "), (25, "! "), (9, "? "), (14, ". ")]]
    passage = "".join(sentences)
    texts = [
        prose(rng, 30) + ". " + passage + prose(rng, 20) + ".",
        "Other words come first. " + passage + "And others follow.",
        "A short sentence may repeat. " + sentences[0] + "It stays.",
        "At the end: so it goes. " + passage.strip(),
    ]
    rows = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {
        0: texts[0],
        1: "Other words come first. And others follow.",
        2: texts[2],
        3: "At the end: so it goes. ",
    }
    lines = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts), unit_ends=["\n"]).collect()}
    assert lines == dict(enumerate(texts))


def test_passages_that_begin_inside_sentences_go(spark):
    rng = random.Random(14)
    passages = [prose(rng, 51) for _ in range(30)]
    texts = [f"{prose(rng, 20)} {p} {prose(rng, 20)}." for p in passages]
    own = [(prose(rng, 15), prose(rng, 25)) for _ in passages]
    texts += [f"{a} {p.replace(' ', chr(10), 3)} {b}." for (a, b), p in zip(own, passages)]
    texts.append("ta " * 200)
    rows = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    for i, (before, after) in enumerate(own):
        assert rows[i] == texts[i]
        left = rows[30 + i].split()
        assert left[:15] == before.split() and left[-25:] == f"{after}.".split()
        assert len(left) <= 40 + 21
    # The earliest occurrence stays whole where copies overlap it.
    assert 30 <= len(rows[60].split()) < 200


def test_repeated_rows_and_empty_tables(spark):
    rng = random.Random(9)
    docs = documents(spark, [prose(rng, 50)])
    assert {r.text for r in remove_repeated_lines(docs.union(docs)).collect()} == {docs.first().text}
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_different_texts_are_no_passage(spark):
    rng = random.Random(15)
    one, two = prose(rng, 25), prose(rng, 25)
    texts = [f"{one}\n{prose(rng, 9)}", f"{two}\n{prose(rng, 9)}", f"{one}\n{two}\nend", f"x\n{one}\n{two}"]
    rows = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: texts[1], 2: texts[2], 3: "x\n"}


def test_passages_without_spaces_go(spark):
    rng = random.Random(16)

    def made_up(n):
        return "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(n))

    passage = "\u3002".join(made_up(40) for _ in range(15))
    texts = [made_up(50) + passage + made_up(50), made_up(70) + "\u3002" + passage + "\u3002" + made_up(70)]
    rows = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert rows[0] == texts[0] and 140 <= len(rows[1]) <= 145 + 2 * 16


def test_every_window_finds_what_a_plain_search_finds(spark):
    rng = random.Random(17)
    parts = [prose(rng, n) for n in (12, 20, 30, 31, 45)]
    texts = [" ".join(rng.choice([*parts, prose(rng, rng.randint(1, 9))]) for _ in range(rng.randint(1, 8))) for _ in range(25)]
    seen, wanted = set(), []
    for text in texts:
        words, gone = text.split(), set()
        for i in range(len(words) - 29):
            window = tuple(words[i : i + 30])
            gone |= set(range(i, i + 30)) if window in seen else set()
            seen.add(window)
        wanted.append([w for i, w in enumerate(words) if i not in gone])
    docs = documents(spark, texts)
    rows = sorted(remove_repeated_lines(docs, reach=1).collect())
    assert [r.text.split() for r in rows] == wanted
