"""Fixed schemas of the request log, the hit store and the portfolio tables.

Every reader applies these schemas instead of inferring types, so a file with
an odd first row can never change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("cf_connecting_ip", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("request_uri", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("accept_language", T.StringType()),
    ]
)

HITS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("visitor", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("is_direct", T.BooleanType()),
    ]
)

# The hit table of a single-domain installation; ``site`` is its number in the portfolio.
SITE_HITS = T.StructType(
    [
        T.StructField("site", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("day", T.StringType()),
        T.StructField("visitor", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("is_bot", T.IntegerType()),
        T.StructField("is_direct", T.IntegerType()),
    ]
)

HIT_COLUMNS = [f.name for f in HITS.fields]
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]

DOMAINS = T.StructType(
    [
        T.StructField("domain_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("stats_token", T.StringType()),
        T.StructField("behind_proxy", T.BooleanType()),
        T.StructField("contact_email", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

MARKETPLACES = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

# Value used for a request header that is missing or empty.  Hits keep
# the client address only through its pseudonym.
HEADER_DEFAULTS = {
    "remote_addr": "0.0.0.0",
    "cf_connecting_ip": "",
    "host": "",
    "request_uri": "/",
    "referer": "",
    "user_agent": "",
    "accept_language": "",
}

# Stored column, the request header it comes from, and its cap in UTF-8 bytes.
BYTE_CAPS = [
    ("host", "host", 255),
    ("path", "request_uri", 500),
    ("referer", "referer", 500),
    ("user_agent", "user_agent", 500),
    ("language", "accept_language", 100),
]

# Daily rows kept by the sales-listing export (about ten years).
EXPORT_DAYS = 3650
