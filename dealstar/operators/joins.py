"""Join helpers that keep hot keys and large sides safe.

* :func:`bounded_broadcast` broadcasts a side only after checking that it
  is small in rows and bytes; beyond that the join is left to adaptive
  execution (sort-merge, with its runtime skew splitting).
* :func:`salted_join` finds the keys that are hot on the large side (a
  map-side-combined count per key) and spreads only their rows over
  ``buckets`` salts, copying only their small-side rows once per salt. Rows
  with null keys are spread too. All other keys join as a plain shuffle join,
  and nothing is copied for them.
* :func:`keyed_join` broadcasts a proven-small side, else salts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes, that is ever shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20
# A key is hot when the large side holds at least this many of its rows.
HOT_KEY_ROWS = 1_000_000
# Largest number of hot keys whose set is broadcast to tag rows.
MAX_HOT_KEYS = 100_000
SALT_BUCKETS = 64


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows of together at most ``max_bytes``.

    Measured, not estimated, on at most ``max_rows`` + 1 rows: text and binary
    columns by their length, nested ones by that of their text form, others
    as 8 bytes.
    """
    def width(name: str, kind: str):
        value = F.col(f"`{name}`")
        if kind.startswith(("array", "map", "struct")):
            value = value.cast("string")
        elif kind not in ("string", "binary"):
            return F.lit(8)
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8

    total = sum((width(name, kind) for name, kind in df.dtypes), F.lit(0).cast("long"))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(total)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else as is."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def _condition(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
               null_safe: bool):
    cond = None
    for lk, rk in keys:
        term = left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        cond = term if cond is None else cond & term
    return cond


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[tuple[str, str]],
                how: str = "left", null_safe: bool = False, buckets: int = SALT_BUCKETS,
                hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join on ``keys``, spreading each hot key of ``big`` over ``buckets`` tasks.

    A row of a hot key gets a salt from a hash of its values (so a retried
    task reproduces it); the small side's rows for hot keys are copied once
    per salt. ``how`` is inner, left, left_semi or left_anti (``big`` is
    always the preserved side). If the hot keys are too many to broadcast as
    a set, every key is salted instead.
    """
    salt, hot_flag = "__salt", "__hot"
    big_keys = [lk for lk, _ in keys]
    counts = big.groupBy(*[F.col(k).alias(f"__h{i}") for i, k in enumerate(big_keys)]) \
        .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= hot_key_rows) \
        .drop("__n").withColumn(hot_flag, F.lit(True))
    if row_count_at_most(counts, MAX_HOT_KEYS):
        hot = F.broadcast(counts)
        hot_keys = [(lk, f"__h{i}") for i, lk in enumerate(big_keys)]
        tagged = big.join(hot, _condition(big, hot, hot_keys, null_safe), "left") \
            .drop(*[f"__h{i}" for i in range(len(big_keys))])
        small_keys = [(rk, f"__h{i}") for i, (_, rk) in enumerate(keys)]
        small_tagged = small.join(hot, _condition(small, hot, small_keys, null_safe), "left") \
            .drop(*[f"__h{i}" for i in range(len(big_keys))])
        is_hot_big = F.coalesce(F.col(hot_flag), F.lit(False))
        is_hot_small = F.coalesce(F.col(hot_flag), F.lit(False))
    else:
        tagged = big.withColumn(hot_flag, F.lit(True))
        small_tagged = small.withColumn(hot_flag, F.lit(True))
        is_hot_big = is_hot_small = F.lit(True)
    if not null_safe:  # null keys match nothing, so their rows may go anywhere
        for key in big_keys:
            is_hot_big = is_hot_big | F.col(key).isNull()
    big_s = tagged.withColumn(salt, F.when(is_hot_big, F.pmod(F.xxhash64(*big.columns), F.lit(buckets)))
                              .otherwise(F.lit(0)).cast("long")).drop(hot_flag)
    salts = F.when(is_hot_small, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    small_s = small_tagged.withColumn(salt, F.explode(salts.cast("array<long>"))).drop(hot_flag)
    cond = _condition(big_s, small_s, keys, null_safe) & (big_s[salt] == small_s[salt])
    joined = big_s.join(small_s, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(salt)
    return joined.drop(big_s[salt]).drop(small_s[salt])


def keyed_join(big: DataFrame, small: DataFrame, keys: Sequence[tuple[str, str]],
               how: str = "left", null_safe: bool = False,
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``small`` when it is proven small, else a hot-key-salted shuffle join."""
    if is_small(small, max_rows):
        small_b = F.broadcast(small)
        return big.join(small_b, _condition(big, small_b, keys, null_safe), how)
    return salted_join(big, small, keys, how, null_safe)
