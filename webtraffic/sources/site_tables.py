"""Hit tables of single-domain installations, brought together in one portfolio store.

An installation numbers its hits 1, 2, 3, ... and delivers its table now and
then, each time with the rows of before and new ones.  Folders named
``site=<number>`` hold the files of one site each, or every row names its site
in ``site``; the portfolio table gives the domain.  Many small sites should be
delivered in the second form: opening a file takes longer than reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtraffic.operators.joins import lookup_join
from webtraffic.schema import HIT_COLUMNS, SITE_HITS
from webtraffic.sources.store import merge_hits
from webtraffic.sources.tables import read_fixed

# A site's number and a row's number share one request id of 63 bits.
ROW_BITS = 40
MAX_SITE = 2 ** (63 - ROW_BITS) - 1


def read_site_tables(spark: SparkSession, path: str, format: str = "json") -> DataFrame:
    """Delivered site tables as JSON lines, Parquet or CSV; text stays as it is, line breaks included.

    Large sites should deliver JSON lines or Parquet: one task reads a whole CSV file.
    """
    return read_fixed(spark, path, SITE_HITS, format, multiline=True)


def site_hits(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Hits of the portfolio store from rows of site tables.

    ``sites`` gives each ``domain_id`` its ``domain``.  A row's request id is made
    of the site's number and the row's own, and is negative, so that it meets no
    id of a request log.  Rows of an unlisted site, or without a number that
    fits, stop the job: they could not be told apart at the next delivery.
    ``day`` is the stored one, also where it is not the date of ``ts``.
    """
    listed = lookup_join(rows, sites.select("domain_id", "domain"), "site", "domain_id")
    fits = F.col("domain").isNotNull() & F.col("site").between(0, MAX_SITE) & F.col("id").between(1, 2**ROW_BITS - 1)
    problem = F.format_string("row %s of site %s: the site is not listed or a number does not fit", "id", "site")
    return listed.select(
        F.when(fits, -(F.shiftleft("site", ROW_BITS) + F.col("id"))).otherwise(F.raise_error(problem).cast("long")).alias("request_id"),
        "domain",
        F.timestamp_seconds("ts").alias("ts"),
        F.col("day").cast("date").alias("day"),
        *HIT_COLUMNS[HIT_COLUMNS.index("visitor") : HIT_COLUMNS.index("is_bot")],
        F.col("is_bot").cast("boolean").alias("is_bot"),
        F.col("is_direct").cast("boolean").alias("is_direct"),
    )


def import_site_tables(spark: SparkSession, path: str, sites: DataFrame, store_path: str, format: str = "json") -> DataFrame:
    """Add the rows of delivered site tables that the store does not hold yet; returns them.

    Importing a delivery again adds nothing, and a grown table adds its new
    rows only.  Rows that differ in nothing but their number all count.  A
    folder may hold several deliveries of a site.
    """
    return merge_hits(spark, store_path, site_hits(read_site_tables(spark, path, format), sites).distinct())
