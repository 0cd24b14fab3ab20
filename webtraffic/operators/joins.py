"""Many-to-one lookup joins that survive a very hot key.

A lookup table (portfolio settings, per-domain totals) is broadcast when a
count proves it small.  Otherwise both sides are shuffled on the key, and any
key that holds a large share of the big side is spread over ``salts``
sub-partitions: its big-side rows get a salt from a hash of the whole row and
its lookup row is repeated once per salt.  Hot keys are found from a
fixed-seed sample of the big side's key column, so the plan is the same on
every run; the sample only picks which keys to spread and never removes rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtraffic.session import BROADCAST_MAX_ROWS

SAMPLE_FRACTION = 0.01
HOT_SHARE = 0.001
SALTS = 64
_SEED = 17


def hot_keys(big: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys estimated to hold at least ``share`` of ``big``'s rows (at most 1/share)."""
    sample = big.select(key).where(F.col(key).isNotNull()).sample(fraction=SAMPLE_FRACTION, seed=_SEED)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    return [r[key] for r in counts.where(F.col("count") >= share * total).select(key).collect()]


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    salts: int = SALTS,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``big`` to a lookup table that has at most one row per key.

    With ``null_safe`` a null key matches a null key, for reports where a
    missing domain is a group of its own.
    """

    def same(a: Column, b: Column) -> Column:
        return a.eqNullSafe(b) if null_safe else a == b

    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), same(big[big_key], small[small_key]), how)
    # A stream is joined per micro-batch, whose size bounds any hot key.
    hot = [] if big.isStreaming else hot_keys(big, big_key)
    # All rows without a key would meet in one task as well.
    is_hot_big = F.col(big_key).isNull() | F.coalesce(F.col(big_key).isin(hot), F.lit(False))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.withColumn("_salt", F.when(is_hot_big, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
    is_hot_small = F.col(small_key).isNull() | F.coalesce(F.col(small_key).isin(hot), F.lit(False))
    spread = F.when(is_hot_small, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_small_salt", F.explode(spread))
    cond = same(salted_big[big_key], salted_small[small_key]) & (salted_big["_salt"] == salted_small["_small_salt"])
    return salted_big.join(salted_small, cond, how).drop("_salt", "_small_salt")
