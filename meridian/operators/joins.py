"""Left lookups on business keys.

Every lookup is a left outer equi-join: unmatched rows survive with NULLs,
NULL keys never match, and repeated right-hand keys multiply rows. Text keys
are compared through ``fold_key`` (case and trailing spaces ignored).

Strategy: only a side whose row count has been checked against a bound is
broadcast explicitly. A larger key table is hashed within each partition, so
that the rows that look it up are shuffled once but never sorted or spilled.
Everything else is left to adaptive execution, which broadcasts a side that
turns out small at run time. It also splits skewed partitions (a product on a
tenth of all lines) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import fold_key

# Largest side broadcast explicitly; anything larger goes through AQE.
BROADCAST_ROW_LIMIT = 100_000
# Largest two-column key lookup (business key -> surrogate key, or surrogate
# key -> one attribute) broadcast explicitly: about 40 MB at most.
KEY_LOOKUP_ROW_LIMIT = 1_000_000


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (one number per partition reaches the driver)."""
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if its size is proven small, else unchanged."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def key_table(df: DataFrame, max_rows: int = KEY_LOOKUP_ROW_LIMIT) -> DataFrame:
    """``df`` as the side of a join that is looked up, with few rows per key:
    broadcast if its size is proven small, else hashed partition by partition."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df.hint("shuffle_hash")


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           fold_text: bool = True, small_right: bool = False,
           max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key = right_key``.

    ``fold_text`` compares text keys ignoring case and trailing spaces.
    ``small_right`` marks a ``key_table``, broadcast when it has at most
    ``max_rows`` rows.
    """
    r = key_table(right, max_rows) if small_right else right
    lk, rk = left[left_key], r[right_key]
    cond = (fold_key(lk) == fold_key(rk)) if fold_text else (lk == rk)
    return left.join(r, cond, "left")
