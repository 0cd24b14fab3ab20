"""Job parameters that session settings can supply when a caller passes none.

``spark.webtraffic.salt``
    Secret key of the visitor pseudonyms.  Jobs that need it fail before they
    read any data when it is neither passed nor set.
``spark.webtraffic.as_of``
    Report date (yyyy-MM-dd) that ends the measurement span; today in UTC
    when it is neither passed nor set.
``spark.webtraffic.domain``
    Domain of single-domain jobs; the portfolio domain with the smallest
    ``domain_id`` when it is neither passed nor set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from webtraffic.functions.hashing import validate_salt


def salt(spark: SparkSession, given: str | None = None) -> str:
    chosen = spark.conf.get("spark.webtraffic.salt", None) if given is None else given
    if chosen is None:
        raise ValueError("pass a salt or set spark.webtraffic.salt: a secret of at least 16 bytes")
    validate_salt(chosen)
    return chosen


def as_of(spark: SparkSession, given: dt.date | str | None = None) -> dt.date:
    chosen = given or spark.conf.get("spark.webtraffic.as_of", None) or dt.datetime.now(dt.timezone.utc).date()
    return chosen if isinstance(chosen, dt.date) else dt.date.fromisoformat(chosen)
