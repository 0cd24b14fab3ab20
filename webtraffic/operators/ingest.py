"""The recording rule: from raw requests to classified, pseudonymized hits.

Every operator here is narrow (no shuffle) except the optional de-duplication
by request id.  The portfolio settings join is a broadcast after a size check;
a portfolio too large for that is joined with its hot domains salted, so a
domain holding a large share of the log never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtraffic.functions.bots import with_bot_flag
from webtraffic.functions.hashing import PLACEHOLDER_PREFIX, validate_salt, visitor_id
from webtraffic.functions.text import last_query_param, utf8_prefix
from webtraffic.functions.timefn import utc_day, utc_hour, whole_second
from webtraffic.schema import BYTE_CAPS, HEADER_DEFAULTS, HIT_COLUMNS, REQUEST_COLUMNS
from webtraffic.operators.joins import lookup_join
from webtraffic.session import BROADCAST_MAX_ROWS

REPORT_PARAM = "stats"


@dataclass(frozen=True)
class SiteSettings:
    """Settings of a single site, for logs that are not split by domain.

    Every operator that takes a portfolio table also takes these; they apply
    to all rows, without a join.  The token becomes a literal of the plan.
    """

    token: str | None = None
    behind_proxy: bool = False
_TOKEN = "_stats_token"
_TRUSTED = "_behind_proxy"


def token_ok(token: Column) -> Column:
    """A report token is usable when set, non-empty and not the placeholder."""
    return token.isNotNull() & (token != "") & ~token.startswith(PLACEHOLDER_PREFIX)


def validate_domain_config(domains: DataFrame) -> DataFrame:
    """Per portfolio domain, whether its report token may open the report."""
    return domains.select(
        "domain_id", "domain", F.coalesce(token_ok(F.col("stats_token")), F.lit(False)).alias("token_ok")
    )


def with_domain_settings(
    requests: DataFrame, domains: DataFrame | SiteSettings, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Attach each request's report token and proxy trust from the portfolio.

    Matching is on exact domain text; an unknown domain gets no token and an
    untrusted proxy.  Idempotent: already attached settings are kept.  The
    portfolio is broadcast when small, else joined with hot domains salted.
    """
    if _TOKEN in requests.columns:
        return requests
    if isinstance(domains, SiteSettings):
        usable = domains.token if domains.token and not domains.token.startswith(PLACEHOLDER_PREFIX) else None
        return requests.withColumn(_TOKEN, F.lit(usable).cast("string")).withColumn(
            _TRUSTED, F.lit(bool(domains.behind_proxy))
        )
    settings = domains.select(
        F.col("domain").alias("_settings_domain"),
        F.when(token_ok(F.col("stats_token")), F.col("stats_token")).alias(_TOKEN),
        F.coalesce(F.col("behind_proxy"), F.lit(False)).alias(_TRUSTED),
    )
    # A domain listed twice must not double its requests.
    settings = (
        settings.groupBy("_settings_domain").agg(F.max(F.struct(_TOKEN, _TRUSTED)).alias("_s"))
        .select("_settings_domain", f"_s.{_TOKEN}", f"_s.{_TRUSTED}")
    )
    joined = lookup_join(requests, settings, "domain", "_settings_domain", "left", max_broadcast_rows)
    return joined.drop("_settings_domain").withColumn(_TRUSTED, F.coalesce(F.col(_TRUSTED), F.lit(False)))


def is_report_view(uri: Column, token: Column) -> Column:
    """True when the last 'stats' query parameter equals the domain's token."""
    return F.coalesce(
        F.when(token.isNotNull() & uri.contains("?"), last_query_param(uri, REPORT_PARAM) == token),
        F.lit(False),
    )


def exclude_report_requests(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Drop the owners' own report views from the request log.

    A wrong or empty token, an undecodable value and an unknown domain are
    ordinary requests.  A placeholder token never opens a report, so it never
    drops a request either.
    """
    cols = requests.columns
    with_settings = with_domain_settings(requests, domains)
    kept = with_settings.where(~is_report_view(F.col("request_uri"), F.col(_TOKEN)))
    return kept.select(*cols) if _TOKEN not in cols else kept


def default_fields(requests: DataFrame) -> DataFrame:
    """Replace a missing or empty header by its default; nothing is trimmed."""
    out = requests
    for name, default in HEADER_DEFAULTS.items():
        out = out.withColumn(name, F.coalesce(F.nullif(F.col(name), F.lit("")), F.lit(default)))
    return out


def client_ip(trusted: Column) -> Column:
    """The proxy header when trusted and set, else the peer address, else 0.0.0.0."""
    forwarded = F.nullif(F.col("cf_connecting_ip"), F.lit(""))
    peer = F.nullif(F.col("remote_addr"), F.lit(""))
    return F.coalesce(F.when(trusted, forwarded), peer, F.lit(HEADER_DEFAULTS["remote_addr"]))


def resolve_client_ip(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Per request, the client address the recording rule pseudonymizes."""
    with_settings = with_domain_settings(requests, domains)
    return with_settings.select("request_id", client_ip(F.col(_TRUSTED)).alias("client_ip"))


def utc_day_and_second(requests: DataFrame) -> DataFrame:
    """Whole-second time, UTC day and UTC hour of each request with a time."""
    ts = F.col("ts")
    return requests.where(ts.isNotNull()).select(
        "request_id",
        whole_second(ts).alias("ts_second"),
        utc_day(ts).alias("day"),
        utc_hour(ts).alias("hour"),
    )


def classify_bots(requests: DataFrame) -> DataFrame:
    """Add ``is_bot`` from the whole user agent."""
    return with_bot_flag(requests)


def flag_direct(requests: DataFrame) -> DataFrame:
    """Add ``is_direct``: a non-bot request whose referrer is null or exactly empty."""
    df = requests if "is_bot" in requests.columns else classify_bots(requests)
    ref = F.col("referer")
    return df.withColumn("is_direct", ~F.col("is_bot") & (ref.isNull() | (ref == "")))


def pseudonymize_visitors(requests: DataFrame, domains: DataFrame, salt: str) -> DataFrame:
    """Replace the client address by its keyed daily pseudonym.

    The salt is checked before any data is touched.
    """
    key = validate_salt(salt)
    with_settings = with_domain_settings(requests.where(F.col("ts").isNotNull()), domains)
    day = utc_day(F.col("ts"))
    return with_settings.select(
        "request_id", day.alias("day"), visitor_id(key, client_ip(F.col(_TRUSTED)), day).alias("visitor")
    )


def truncate_fields(requests: DataFrame) -> DataFrame:
    """Default the headers, then cap them at the stored byte limits."""
    d = default_fields(requests)
    return d.select(
        "request_id", *[utf8_prefix(F.col(src), cap).alias(dst) for dst, src, cap in BYTE_CAPS]
    )


def split_invalid(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that can be recorded and rows that cannot.

    A row cannot be recorded without an event time, or when its source line
    did not parse (a ``_corrupt_record`` column holds its text).
    """
    bad = F.col("ts").isNull()
    if "_corrupt_record" in requests.columns:
        bad = bad | F.col("_corrupt_record").isNotNull()
    return requests.where(~bad), requests.where(bad)


def split_invalid_requests(requests: DataFrame) -> DataFrame:
    """Every request with a ``valid`` flag: the two halves of ``split_invalid``."""
    return requests.select("request_id", "received_at", F.col("ts").isNotNull().alias("valid"))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Keep one row per request id; repeated log lines are identical copies.

    Because a repeated line is an exact copy, dropping repeated whole rows
    keeps one row per request id and never merges two ids.  Grouping on the
    whole row plans as a hash aggregation with map-side combining, where
    ``dropDuplicates(["request_id"])`` would need ``first()`` over text
    columns and fall back to sorting the entire log.  No key is hot: each
    request id is one request.
    """
    return requests.distinct()


def build_hits(
    requests: DataFrame, domains: DataFrame, salt: str, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Apply the whole recording rule, one hit per kept request with a time.

    Order matters: the bot rule sees the full user agent, and only then are the
    stored values cut to their byte caps.  No client address is output.
    Columns named in ``carry`` (such as a source line id) come first.
    """
    key = validate_salt(salt)
    df = with_domain_settings(requests.where(F.col("ts").isNotNull()), domains)
    df = df.where(~is_report_view(F.col("request_uri"), F.col(_TOKEN)))
    df = with_bot_flag(default_fields(df))
    day = utc_day(F.col("ts"))
    bot = F.col("is_bot")
    df = df.select(
        *carry,
        "request_id",
        "domain",
        whole_second(F.col("ts")).alias("ts"),
        day.alias("day"),
        visitor_id(key, client_ip(F.col(_TRUSTED)), day).alias("visitor"),
        *[utf8_prefix(F.col(src), cap).alias(dst) for dst, src, cap in BYTE_CAPS],
        bot.alias("is_bot"),
        (~bot & (F.col("referer") == "")).alias("is_direct"),
    )
    return df.select(*carry, *HIT_COLUMNS)


def ingest_hits(requests: DataFrame, domains: DataFrame, salt: str) -> DataFrame:
    """Hits of a raw log: one per distinct request id with a time, report views dropped."""
    validate_salt(salt)
    recordable = requests.select(*REQUEST_COLUMNS).where(F.col("ts").isNotNull())
    return build_hits(dedupe_requests(recordable), domains, salt)
