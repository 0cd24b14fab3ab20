import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.odd_rows import documents, odd_texts, prose
from webtraffic.llm.fill_in_middle import TokenList, restored, with_middle_last

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def _plainly(text, doc_id):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, "plain", len(tokens), None, None
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(tokens), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(tokens), len(prefix), len(middle)


def test_every_rank_has_its_offset():
    for text in ["", "a", "né 𝒳-x  ABC d9", "word " * 700 + "é" * 70]:
        tokens = TokenList(text)
        parts = TOKEN.findall(text)
        assert len(tokens) == len(parts)
        assert [tokens.offset(i) for i in range(len(parts) + 1)] == [len("".join(parts[:i])) for i in range(len(parts) + 1)]


def test_forms_equal_a_plain_cut_and_give_the_text_back(spark):
    rng = random.Random(3)
    texts = odd_texts(rng) + ["holds <P> a mark", "<", "<S", "S><M", "P>a<", "𝒳𝒳", "x" * 300]
    texts += [prose(rng, rng.randint(1, 40)).replace("ta", "<") for _ in range(150)]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") != 5, F.col("doc_id")))
    docs = docs.withColumnRenamed("hits", "fim").withColumnRenamed("n_chars", "n")
    out = with_middle_last(docs).withColumn("back", restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(out) == len(texts)
    assert {r.fim.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert tuple(r.fim) == _plainly(r.text, r.doc_id)
        assert r.back == (r.text or "")
    assert with_middle_last(docs.limit(0)).count() == 0
