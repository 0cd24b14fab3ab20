"""A training corpus in five stages: filter, remove duplicates and benchmark text, pack.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` has the columns
of the ``documents`` table, and all but the last return these columns again.
``run`` writes every stage's result as a table and reads it for the next one,
so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtraffic.llm import decontaminate, jobs, packing, quality, repeated_lines, simhash
from webtraffic.operators.joins import lookup_join
from webtraffic.session import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the ``labels`` table, rejects."""
    labelled = jobs.table(spark, tables_dir, "labels").select(F.col("doc_id").alias("_labelled")).distinct()
    sample = lookup_join(docs.select("doc_id", "text"), labelled, "doc_id", "_labelled", "left_semi")
    model = jobs.quality_model(spark, quality.with_statistics(sample).drop("text"), tables_dir)
    scored = quality.with_scores(quality.with_statistics(docs, name="_statistics"), model, "_statistics", "_score")
    return scored.where(F.col("_score") >= jobs.QUALITY_THRESHOLD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id.

    Rows with the same id and text count as one, and one of them stays.  Rows
    that share an id only stay or go together, and rows without an id stay.
    """
    docs = _once(docs)
    groups = simhash.near_duplicate_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of nothing else goes."""
    cut = repeated_lines.remove_repeated_lines(docs).where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    return _measured(cut).select(docs.columns)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table; a document of nothing else goes."""
    found = decontaminate.benchmark_hits(docs, jobs.table(spark, tables_dir, "benchmark"), name="_hits")
    cut = decontaminate.without_spans(found, hits="_hits").where((F.size("_hits.spans") == 0) | F.col("text").rlike(r"\S"))
    return _measured(cut).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated-lines", cut_repeated_lines),
    ("benchmark-text", cut_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def _once(docs: DataFrame) -> DataFrame:
    """One row per id and text.  Whole texts are shuffled only if any row repeats."""
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    if keyed.groupBy("doc_id", "_text_key").count().where("count > 1").isEmpty():
        return docs
    return staged(keyed.dropDuplicates(["doc_id", "_text_key"]).select(docs.columns), "distinct-documents")
