"""Byte-bounded text helpers and URL pieces, all built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webtraffic.functions.bots import ascii_lower


def utf8_prefix(c: Column, max_bytes: int) -> Column:
    """Longest prefix of whole characters that fits in ``max_bytes`` UTF-8 bytes.

    Spark's string ``substring`` counts characters, so the value is cut as
    binary.  A cut inside a multi-byte character leaves an invalid tail; the
    longest of the four candidate cuts that is valid UTF-8 is the answer, since
    a character has at most four bytes.  Values within the cap are returned
    unchanged; invalid input is repaired first.
    """
    valid = F.make_valid_utf8(c)
    raw = valid.cast("binary")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string"))
        for k in range(4)
        if max_bytes - k > 0
    ]
    return F.when(F.octet_length(valid) <= max_bytes, valid).otherwise(
        F.coalesce(*candidates, F.lit(""))
    )


def after_first(c: Column, sep: str) -> Column:
    """Text after the first ``sep`` in ``c``; null when ``sep`` does not occur."""
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + len(sep), F.length(c) + 1))


def last_query_param(uri: Column, name: str) -> Column:
    """Decoded value of the last query parameter called ``name``.

    The query string is the text after the first '?'.  It splits on '&'; a
    parameter's name and value are the parts before and after its first '='
    (no '=' means an empty value), both percent-decoded with '+' as a space.
    Null when there is no such parameter or its value cannot be decoded.
    """
    params = F.split(after_first(uri, "?"), "&")
    named = F.filter(params, lambda p: F.try_url_decode(F.substring_index(p, "=", 1)) == name)
    last = F.try_element_at(named, F.lit(-1))
    raw_value = F.coalesce(after_first(last, "="), F.when(last.isNotNull(), F.lit("")))
    return F.try_url_decode(raw_value)


def referer_host(referer: Column) -> Column:
    """Host of a referrer URL: after the first '://' up to '/', '?', '#' or ':'.

    ASCII letters are lower-cased.  Null when the referrer has no '://'.
    """
    rest = after_first(referer, "://")
    return ascii_lower(F.regexp_extract(rest, r"^([^/?#:]*)", 1))


def dot_suffixes(host: Column) -> Column:
    """The host and every suffix that follows one of its dots.

    ``a.b.example`` gives ``[a.b.example, b.example, example]``, so a list of
    registered hosts matches the host itself and all its subdomains by
    equality.
    """
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."),
    )
