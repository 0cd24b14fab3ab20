"""A list of the lines and sentences that several texts hold, short ones included.

It shows what a corpus repeats (notices, captions, signatures) before
anybody decides what to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.operators.joins import lookup_join
from webtraffic.session import staged

# Line breaks, spaces after a sentence, and the place after a sentence of scripts without spaces.
BREAKS = r"[\n\r]+|(?<=[.!?])[ \t]+|(?<=[。！？])"


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 1) -> DataFrame:
    """Every occurrence of a line or sentence that at least two documents hold.

    Passages are equal if they differ only in case and white space.  Returns
    the document's id, ``position`` (the passage's number in its text, from 0),
    the ``passage`` as it stands there, ``n_words``, ``documents`` (how many hold it)
    and ``first_doc_id`` (the smallest id among them).  Other columns are left out.

    Rows that share an id, null included, are one document, and each row lists
    its own passages.  Null, empty and blank texts have none.  A passage that
    only one document repeats is not listed.

    Only digests are counted; a digest held by a large part of all documents is
    added up before the shuffle and spread over tasks when its places are listed.
    """
    units = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, BREAKS)).alias("position", "passage"))
    plain = F.trim(F.regexp_replace(F.lower("passage"), r"\s+", " "))
    units = (
        units.withColumn("_plain", plain)
        .where("_plain != ''")
        .select("doc_id", "position", "passage", F.size(F.split("_plain", " ")).alias("n_words"), F.unhex(F.md5("_plain")).alias("_digest"))
        .where(F.col("n_words") >= min_words)
    )
    # Read several times below, so the texts are split only once.
    units = staged(units, "passages")
    holders = units.select("_digest", "doc_id").distinct().groupBy("_digest").agg(
        F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_doc_id")
    )
    repeated = staged(holders.where("documents > 1").withColumnRenamed("_digest", "_repeated"), "repeated-digests")
    return lookup_join(units, repeated, "_digest", "_repeated", "inner").drop("_digest", "_repeated")
