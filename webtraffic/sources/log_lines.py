"""Raw JSON collector lines parsed with a fixed schema into request rows.

Each line is parsed once into Spark's VARIANT type, which keeps the JSON type
of every field.  That lets the job reject a number where text belongs, which
a plain ``from_json`` would silently turn into text.  Everything runs in the
JVM; no line passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtraffic.schema import REQUEST_COLUMNS
from webtraffic.session import with_shared_value

_TEXT_FIELDS = [
    "domain", "remote_addr", "cf_connecting_ip", "host",
    "request_uri", "referer", "user_agent", "accept_language",
]
# Epoch seconds that a timestamp can hold: 0001-01-01 to 9999-12-31 UTC.
_MIN_TS, _MAX_TS = -62135596800, 253402300799


def _field(v: Column, field: str, kind: str) -> Column:
    return F.try_variant_get(v, f"$[0].{field}", kind)


def _json_type(v: Column, field: str) -> Column:
    """JSON type of a top-level field, null when the field is absent."""
    return F.schema_of_variant(_field(v, field, "variant"))


def _absent_null_or(v: Column, field: str, json_type: str) -> Column:
    t = _json_type(v, field)
    return t.isNull() | t.isin("VOID", json_type)


def with_parsed_line(lines: DataFrame) -> DataFrame:
    """Add ``_valid`` and the request fields parsed from ``line``.

    A line is valid when, ignoring surrounding white space, it is one JSON
    object whose ``ts`` is an integer and whose other known fields are absent,
    null or of their type.  Unknown fields and key order do not matter.
    """
    # The parser ignores text after a complete value.  In an array before a marker
    # that only this line has, such text ends the array or breaks it, and the marker
    # is not found.  The line is parsed once; the checks below all read the result.
    marker = F.xxhash64("line")
    marked = F.concat(F.lit("["), "line", F.lit(","), marker.cast("string"), F.lit("]"))
    lines = with_shared_value(lines, "_v", F.try_parse_json(marked))
    v = F.col("_v")
    ts_secs = _field(v, "ts", "long")
    valid = (
        (F.try_variant_get(v, "$[1]", "long") == marker)
        & F.try_variant_get(v, "$[0]", "map<string,variant>").isNotNull()
        & (_json_type(v, "ts") == "BIGINT")
        & ts_secs.between(_MIN_TS, _MAX_TS)
        & _absent_null_or(v, "request_id", "BIGINT")
    )
    for name in _TEXT_FIELDS:
        valid = valid & _absent_null_or(v, name, "STRING")
    parsed = lines.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    return parsed.select(
        "line_id",
        "collector",
        "received_at",
        "line",
        "_valid",
        _field(v, "request_id", "long").alias("request_id"),
        F.when(F.col("_valid"), F.timestamp_seconds(_field(v, "ts", "long"))).alias("ts"),
        *[_field(v, n, "string").alias(n) for n in _TEXT_FIELDS],
    )


def parse_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split collector lines into parsed request rows and rejected lines.

    The first frame has ``line_id`` followed by the request columns; the
    second holds the rejected lines unchanged, for a quarantine table.
    """
    parsed = with_parsed_line(lines)
    good = parsed.where(F.col("_valid")).select("line_id", *REQUEST_COLUMNS)
    bad = parsed.where(~F.col("_valid")).select("line_id", "collector", "received_at", "line")
    return good, bad


def dedupe_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One parsed line per request when several collectors ship the same requests.

    Of the valid lines with one request id the earliest received stays, ties
    going to the smallest ``line_id``; its values are taken as they are.  Valid
    lines without a request id all stay.  The second frame holds the rejected
    lines, as in ``parse_log_lines``.  The choice is an aggregation that starts
    before the shuffle, so a request shipped very often costs one row per task.
    """
    parsed = with_parsed_line(lines)
    bad = parsed.where(~F.col("_valid")).select("line_id", "collector", "received_at", "line")
    others = [c for c in REQUEST_COLUMNS if c not in ("request_id", "received_at")]
    # Lines without a request id are told apart by their own id.
    own = F.when(F.col("request_id").isNull(), F.col("line_id"))
    first = (
        parsed.where(F.col("_valid"))
        .groupBy("request_id", own.alias("_own"))
        .agg(F.min(F.struct("received_at", "line_id", "collector", *others)).alias("_first"))
    )
    kept = first.select("request_id", "_first.*").select("line_id", "collector", *REQUEST_COLUMNS)
    return kept, bad
