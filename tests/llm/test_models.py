import random
import time

import numpy as np
import pandas as pd

from tests.llm.odd_rows import documents, odd_texts, prose
from webtraffic.llm import language, main_text, neighbours, quality, sample_pages, dom


def test_quality_scores_separate_held_out_documents(spark):
    """Made-up prose is good, the same prose with symbols strewn in is bad."""
    rng = random.Random(10)

    def rows(n):
        texts = [prose(rng, rng.randint(20, 200)) for _ in range(n)]
        labels = [i % 3 != 0 for i in range(n)]
        return [t if good else t.replace(" ", "### ") for t, good in zip(texts, labels)], labels

    (texts, labels), (held, expected) = rows(900), rows(150)
    learned = spark.createDataFrame([(t, int(y)) for t, y in zip(texts, labels)] + [("x", None)], "text string, label int")
    model = quality.fit(quality.with_statistics(learned))
    docs = quality.with_statistics(documents(spark, held + odd_texts(rng)))
    scores = [r.score for r in quality.with_scores(docs, model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert np.mean([(s >= 0.5) == y for s, y in zip(scores, expected)]) > 0.97
    untrained = quality.fit(quality.with_statistics(learned.limit(0)))
    assert {r.score for r in quality.with_scores(docs, untrained).collect()} == {quality.NEUTRAL}


def test_isotonic_curve_rises_and_keeps_the_share_of_ones():
    rng = np.random.default_rng(0)
    steps = [(s / 50, int(rng.binomial(20, s / 50)), 20) for s in range(51)]
    scores, shares = quality.isotonic(steps)
    assert (np.diff(scores) > 0).all() and (np.diff(shares) > 0).all()
    assert shares[0] >= 0 and shares[-1] <= 1


def test_languages_of_held_out_texts(spark):
    """Three made-up languages with endings of their own."""
    rng = random.Random(11)
    endings = {"aa": "ing", "bb": "keit", "cc": "ção"}

    def text(name):
        return " ".join(w + endings[name] if rng.random() < 0.5 else w for w in prose(rng, 40).split())

    names = [rng.choice(list(endings)) for _ in range(240)]
    known = spark.createDataFrame([(n, text(n)) for n in names] + [(None, "x"), ("aa", None)], "lang string, text string")
    model = language.train(language.sample_words(known), steps=250)
    held = [rng.choice(list(endings)) for _ in range(60)]
    docs = documents(spark, [text(n) for n in held] + [None, "", "12 + 30", "é" * 5000])
    rows = language.with_languages(docs, model).orderBy("doc_id").collect()
    assert np.mean([r.lang_pred == n for r, n in zip(rows, held)]) > 0.95
    assert [r.lang_pred for r in rows[60:63]] == ["und"] * 3 and rows[63].lang_pred in endings
    assert all(0 <= r.score <= 1 for r in rows)
    nothing = language.train(language.sample_words(known.limit(0)))
    assert {r.lang_pred for r in language.with_languages(docs, nothing).collect()} == {"und"}


def test_language_samples_take_each_text_once(spark):
    rng = random.Random(15)
    texts = [prose(rng, 20) for _ in range(5)]
    known = spark.createDataFrame([("aa", t) for t in texts * 200] + [("bb", texts[0])], "lang string, text string")
    sample = language.sample_words(known, documents=10)
    assert sorted(sample["lang"]) == ["aa"] * 5 + ["bb"]


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    layer = language.Direction(rng, 3)
    for name in ("inputs", "recurrent", "output"):
        setattr(layer, name, getattr(layer, name).astype(float))
    data = rng.integers(97, 103, (4, 5))
    weight = rng.normal(size=(5, 4, 3))
    kept = []
    states = layer.run(data, kept)
    for values, gradient in zip(layer.parameters(), layer.gradients(data, states, kept, weight)):
        for at in list(zip(*np.nonzero(gradient)))[:10]:
            before, step = values[at], 1e-2
            values[at] = before + step
            up = (layer.run(data) @ layer.output * weight).sum()
            values[at] = before - step
            down = (layer.run(data) @ layer.output * weight).sum()
            values[at] = before
            assert abs((up - down) / (2 * step) - gradient[at]) < 1e-2 * (1 + abs(gradient[at]))


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + 0.6 * rng.normal(size=16)).round(3).tolist() for i in range(1500)]
    vectors += [vectors[0]] * 400  # one very frequent vector
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 1.0]]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 50 = 0 or vec_id >= 2000")
    found = {}
    for r in neighbours.nearest(table, asked, k=5, shard_rows=600, query_rows=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    queries = range(0, len(vectors), 50)
    for q in queries:
        cosine = units @ units[q]
        best = sorted((-round(c, 12), i) for i, c in enumerate(cosine) if i != q)[:5]
        got = found[q]
        assert [r for r, _, _ in got] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[i] - score) < 1e-12 for _, i, score in got)
        hits += len({i for _, i in best} & {i for _, i, _ in got})
    assert hits / (5 * len(queries)) >= 0.9
    assert [i for _, i, _ in found[0]] == [1500, 1501, 1502, 1503, 1504]
    assert set(found) - set(queries) == {2005, 2006} and found[2005][0][1] == 2006
    assert neighbours.nearest(table.limit(0), asked).count() == 0


def test_tiny_and_huge_vectors_are_neighbours_like_others(spark):
    rows = [(1, [1.0, 2.0]), (2, [1e-200, 2.1e-200]), (3, [1e200, 3e200]), (4, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 1"), k=3).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [2, 3, 4]
    assert abs(found[0].score - 5.2 / (5 * (1 + 2.1**2)) ** 0.5) < 1e-12


def test_repeated_rows_hide_no_equal_vectors(spark):
    rows = [(1, [1.0, 2.0])] * 8 + [(2, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 1"), k=3).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [2, 3, 4]


def test_main_text_of_held_out_layouts():
    rng = random.Random(12)
    pages = [sample_pages.page(rng) for _ in range(150)]
    right = 0
    for page, text in zip(pages, main_text.extract(pages, main_text.model())):
        nodes = dom.parse(page)
        right += text == "\n".join(dom.blocks(nodes, [node.marked for node in nodes]))
    assert right / len(pages) > 0.85


def test_main_text_of_odd_pages(spark):
    page = """<!doctype html><html><head><title>T</title><script>var t="</p>";</script></head><body>
      <div class=menu><a href=/a>Home</a> <a href=/b>News</a></div>
      <div class="entry"><h1>A &amp; B</h1><p>One  long <b>sent</b>ence
      about things, with&nbsp;words.<p>Second &#233;t&eacute;, also long enough to read, really.</div>
      <div id="comments"><p>I disagree with all of this, strongly.</p></div><footer>&copy; Me</footer></body>"""
    html = [page, None, "", "<", "<p", "no markup at all, just words", "<div>" * 3000 + "deep", '<a title="x>broken <p>text']
    rows = main_text.with_main_text(documents(spark, html), "text", "main").orderBy("doc_id").collect()
    assert rows[0].main == "A & B\nOne long sentence about things, with words.\nSecond été, also long enough to read, really."
    assert rows[1].main == rows[2].main == ""
    assert all(r.main is not None and r.hits == "kept" for r in rows)


def test_elements_left_open_lose_no_text():
    """Made-up pages that leave out end tags, or whose head holds a script with an unpaired quote."""
    article = "<div><p>First words.</p><p>Second words.</p></div>"
    pages = [
        f"<head><meta charset=utf-8><title>T</title><body>{article}",
        f"<head><title>T</title>{article}",
        f"<head><script>if (i<n) s = i<n ? 'a : b</script><title>It's</title></head><body>{article}</body>",
        f"<head><title>T</title></head><body><div><button>Menu</div>{article}<button>More</button></body>",
        f"<body><button>Menu{article}<button><div>More</div></button></body>",
        f"<body><select><option>One{article}</body>",
        f"<body><svg><path d='M0'>{article}</body>",
        f"<body><div><svg><style>a<b '</style><title>x</title></div>{article}<svg></svg></body>",
    ]
    for page in pages:
        nodes = dom.parse(page)
        assert dom.blocks(nodes, [True] * len(nodes)) == ["First words.", "Second words."], page
    nodes = dom.parse("<head> Words <b>of</b> a body")
    assert dom.blocks(nodes, [True]) == ["Words of a body"]


def test_markup_hides_no_text():
    """Made-up pages with stray quotation marks, empty comments and formulas."""
    pages = {
        "<p title=it's>First words.</p><p>It isn't here.</p>": ["First words.", "It isn't here."],
        "<p>One</p><!--><p>Two</p><!-- no --><p>Three</p>": ["One", "Two", "Three"],
        "<p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be 1.</p>": ["Let x be 1."],
        "<p title='a > b' data-x=\"1>2\">Text</p>": ["Text"],
        "<p>if i<n then stop": ["if i<n then stop"],
        "<p>Cut off</p><p class=\"a b": ["Cut off"],
        "<p>Cut off</p><!-- <p": ["Cut off"],
    }
    for page, text in pages.items():
        nodes = dom.parse(page)
        assert dom.blocks(nodes, [True] * len(nodes)) == text, page


def test_broken_pages_take_no_longer_than_whole_ones():
    for page in ("i<n " * 250_000, '<i =">" ' * 120_000, "<!--" * 250_000, "<p a='" * 150_000 + ">"):
        start = time.perf_counter()
        dom.parse(page)
        assert time.perf_counter() - start < 3, page[:10]


def test_texts_without_letters_have_no_language(spark):
    model = language.train(pd.DataFrame({"lang": ["a", "b"], "words": [[b"one"], [b"two"]]}), steps=2)
    rows = language.with_languages(documents(spark, ["\u00bd 2\u00b2", "12 %", None, "\u00bd x"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False]
