"""Keyed daily visitor pseudonyms: HMAC-SHA256 built from Spark's ``sha2``.

Spark has no HMAC function, so the construction of RFC 2104 is written out
with built-in expressions and stays inside generated code:

    HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m))

where ``K'`` is the key (hashed first when longer than the 64-byte block)
padded with zero bytes.  The two padded keys become binary literals of the
plan, so query plans and event logs are as sensitive as the salt itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64
MIN_SALT_BYTES = 16
PLACEHOLDER_PREFIX = "CHANGE_ME"
VISITOR_HEX_CHARS = 16


class InvalidSaltError(ValueError):
    """The salt is too short or is the configuration placeholder."""


def validate_salt(salt: str) -> bytes:
    """Return the salt's UTF-8 bytes, refusing a weak or placeholder salt."""
    if not isinstance(salt, str):
        raise InvalidSaltError("the salt must be text")
    key = salt.encode("utf-8")
    if len(key) < MIN_SALT_BYTES:
        raise InvalidSaltError(f"the salt must be at least {MIN_SALT_BYTES} bytes long")
    if salt.startswith(PLACEHOLDER_PREFIX):
        raise InvalidSaltError("the salt is still the configuration placeholder")
    return key


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """The inner and outer padded keys of HMAC-SHA256 for ``key``."""
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256_hex(key: bytes, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of a binary or string column."""
    inner, outer = hmac_pads(key)
    msg = message.cast("binary")
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(inner), msg), 256))
    return F.sha2(F.concat(F.lit(outer), inner_digest), 256)


def visitor_id(key: bytes, client_ip: Column, day: Column) -> Column:
    """First 16 hex characters of HMAC(salt, ip + '|' + yyyy-MM-dd)."""
    message = F.concat(client_ip, F.lit("|"), F.date_format(day, "yyyy-MM-dd"))
    # Named here, so the padded keys never appear in a generated column name.
    return F.substring(hmac_sha256_hex(key, message), 1, VISITOR_HEX_CHARS).alias("visitor")
