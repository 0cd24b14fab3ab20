"""The operators of this package over a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns one row per document, page,
piece or query, with ids and digests instead of whole texts where a reader
needs no more.  Folders hold ``<table>.parquet`` files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtraffic.llm import (
    collocations, decontaminate, fill_in_middle, language, main_text, neighbours, packing, passages, quality,
    repeated_lines, sharding, simhash, sketches, tokens,
)
from webtraffic.session import staged

SHARDS = 24
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bytes_of(text: Column) -> Column:
    """UTF-8 bytes of a text; a null text has none."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 256 to 2048 ids, one row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, token totals and truncated totals for every document length."""
    return tokens.length_histogram(tokens.token_lengths(table(spark, tables_dir, "documents").select("text")))


def find_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that occur in benchmark windows, and the items they come from."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(docs, table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    ids = F.array_sort(F.transform("hits.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "hits.spans",
    )


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages that an earlier document or line holds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line and sentence that several documents hold, short ones included, wherever it stands."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"))


def shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts and equal source mixture."""
    text = bytes_of(F.col("text"))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleaved_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_model(spark: SparkSession, stats: DataFrame, tables_dir: str) -> quality.QualityModel:
    """A model learned from four fifths of the labelled documents, given their statistics."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.fit(stats.where(_fold("doc_id", 5) != 0).join(labels, "doc_id"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    stats = staged(quality.with_statistics(docs).drop("text"), "document-statistics")
    model = quality_model(spark, stats, tables_dir)
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    return quality.with_scores(stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = table(spark, tables_dir, "documents")
    model = language.train(language.sample_words(docs.where(_fold("doc_id", 3) != 1)))
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    return language.with_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one by id, searched in all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, comments and other surroundings."""
    pages = main_text.with_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def move_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with checksums of the output and of the text rebuilt from it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    output, form = F.col("fim.output"), F.col("fim.form")
    return fill_in_middle.with_middle_last(docs).select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(output, form).cast("binary"), 256).alias("restored_sha256"),
    )


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words occur together most often beyond chance."""
    phrases = collocations.frequent_phrases(table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return collocations.collocations(phrases).withColumnRenamed("group", "lang")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one to keep of each."""
    groups = sketches.near_duplicate_sets(table(spark, tables_dir, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
