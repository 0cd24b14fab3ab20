import random

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.odd_rows import odd_texts, prose


def test_stages_drop_and_cut_what_they_should(spark, tmp_path):
    """Good and bad made-up prose with a near copy, a shared passage and a benchmark passage."""
    rng = random.Random(13)
    good = [prose(rng, rng.randint(40, 800)) for _ in range(300)]
    bad = [prose(rng, rng.randint(40, 800)).replace(" ", "%%% ") for _ in range(100)]
    words, passage, item = prose(rng, 600).split(), prose(rng, 70), prose(rng, 30)
    near = [" ".join(words), " ".join([*words[:300], "other", *words[301:]])]
    texts = good + bad + near + [good[1] + "\n" + passage, passage + "\n" + prose(rng, 60), prose(rng, 60) + " " + item]
    texts += odd_texts(rng)
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 300), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r.text for r in kept.collect()}
        path = str(tmp_path / name)
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        after = {r.doc_id: r.text for r in kept.collect()}
        if name == "quality":
            assert set(range(300)) | {400, 401, 402, 403, 404} <= set(after) and not set(range(300, 400)) & set(after)
        elif name == "near-duplicates":
            assert 400 in after and 401 not in after and set(range(300)) <= set(after)
        elif name == "repeated-lines":
            assert after[403] == before[403].split("\n")[1] and passage in after[402]
            assert all(after[i] == before[i] for i in range(300))
        else:
            assert item not in after[404] and after[404].split() == before[404].split()[:60]
            assert all(after[i] == before[i] for i in range(300))
    assert kept.where(F.col("n_chars") != F.char_length("text")).count() == 0
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    packed = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert packed.where("n != all").count() == 0 and packed.count() == kept.count()

    # Rows given twice change nothing.
    twice = tmp_path / "twice"
    docs.union(docs).write.parquet(str(twice / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).write.parquet(str(twice / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(twice)).agg(F.sum("length")).first() == pieces.agg(F.sum("length")).first()
    docs.limit(0).write.mode("overwrite").parquet(str(twice / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(twice)).count() == 0
