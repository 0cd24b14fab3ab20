"""Readers with fixed schemas for the request log, hit store and portfolio."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webtraffic.schema import DOMAINS, HITS, LOG_LINES, MARKETPLACES, REQUESTS


# Quotes inside a quoted field are doubled, as in RFC 4180.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, casting, with missing ones null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_fixed(
    spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet", multiline: bool = False
) -> DataFrame:
    """Read ``path`` in ``format`` with a fixed schema, never inferring types.

    Parquet and JSON lines take the schema directly, so absent columns read as
    null.  CSV is read with a header and every field as text, then cast by
    column name, so a file without an optional column still lines up.  In
    CSV an empty field is null and a quoted empty field is an empty string.
    Only with ``multiline`` may a quoted field hold line breaks; one task then
    reads a whole file.
    """
    if format == "csv":
        # An unquoted empty field is null and a quoted one ("") is an empty
        # string, as Spark writes them; the null marker must not be "", or
        # both would read as null.
        raw = spark.read.options(**CSV_OPTIONS, nullValue="\u0000", inferSchema=False, multiLine=multiline).csv(path)
        return _conform(raw, schema)
    if format == "json":
        return _conform(spark.read.schema(schema).json(path), schema)
    if format == "parquet":
        return _conform(spark.read.schema(schema).parquet(path), schema)
    raise ValueError(f"unsupported format: {format}")


CORRUPT_RECORD = "_corrupt_record"


def read_requests(
    spark: SparkSession, path: str, format: str = "parquet", keep_corrupt: bool = False
) -> DataFrame:
    """A request log as Parquet, JSON lines or CSV, in the fixed request schema.

    With ``keep_corrupt`` (JSON lines only) a line that does not parse keeps
    its raw text in ``_corrupt_record``, so the quarantine can hold it;
    its other fields are null.
    """
    if keep_corrupt and format == "json":
        schema = T.StructType(REQUESTS.fields + [T.StructField(CORRUPT_RECORD, T.StringType())])
        raw = (
            spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
            .json(path)
        )
        return _conform(raw, schema)
    return read_fixed(spark, path, REQUESTS, format)


def read_hits(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """The hit store; with ``missing_ok`` a store not yet written reads as empty."""
    return read_or_empty(spark, path, HITS) if missing_ok else read_fixed(spark, path, HITS)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table in a fixed schema, without rows if it was never written."""
    try:
        return read_fixed(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or str(err)):
            return spark.createDataFrame([], schema)
        raise


def read_domains(spark: SparkSession, path: str) -> DataFrame:
    return read_fixed(spark, path, DOMAINS)


def read_marketplaces(spark: SparkSession, path: str) -> DataFrame:
    return read_fixed(spark, path, MARKETPLACES)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_fixed(spark, path, LOG_LINES)
