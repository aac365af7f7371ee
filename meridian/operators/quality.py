"""General data-quality rules. Each returns its violations; no rows is a pass.

Seven rules cover every check of the warehouse: unique key, not null,
allowed values, forbidden values, forbidden pattern, ordered columns and a
free row predicate. Grouping rules aggregate with a map-side partial count,
so a key holding a large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import fold_key


def duplicate_keys(df: DataFrame, keys: Sequence[str], fold: Sequence[str] = (),
                   count_name: str = "duplicate_count") -> DataFrame:
    """Key values seen on more than one row, with their row count.

    NULLs group together. Columns in ``fold`` are grouped ignoring case and
    trailing spaces and shown by their smallest original value.
    """
    group_cols = [fold_key(k).alias(f"_g_{k}") if k in fold else F.col(k) for k in keys]
    shown = [F.min(k).alias(k) for k in keys if k in fold]
    grouped = df.groupBy(*group_cols).agg(*shown, F.count(F.lit(1)).alias(count_name))
    return grouped.where(F.col(count_name) > 1).select(*keys, count_name)


def _grouped_values(df: DataFrame, column: str, predicate: Column) -> DataFrame:
    """Distinct values of ``column`` among rows matching ``predicate``, grouped
    ignoring case and trailing spaces, each shown by its smallest original."""
    return (df.where(predicate)
              .groupBy(fold_key(column).alias("_group"))
              .agg(F.min(column).alias(column))
              .select(column))


def values_outside(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct values outside ``allowed``; NULL is never reported."""
    folded = fold_key(column)
    allowed_folded = [a.rstrip(" ").upper() for a in allowed]
    return _grouped_values(df, column, folded.isNotNull() & ~folded.isin(allowed_folded))


def values_among(df: DataFrame, column: str, forbidden: Sequence[str],
                 include_null: bool = False) -> DataFrame:
    """Distinct values that are in ``forbidden`` (and NULL when ``include_null``)."""
    folded = fold_key(column)
    hit = folded.isin([v.rstrip(" ").upper() for v in forbidden])
    if include_null:
        hit = hit | F.col(column).isNull()
    return _grouped_values(df, column, hit)


def rows_where(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Every row (copies included) matching ``predicate``; NULL never matches."""
    return df.where(predicate).select(*columns)


def null_values(df: DataFrame, column: str, columns: Sequence[str]) -> DataFrame:
    return rows_where(df, F.col(column).isNull(), columns)


def out_of_order(df: DataFrame, earlier: str, later: str, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``earlier`` column is after its ``later`` column."""
    return rows_where(df, F.col(earlier) > F.col(later), columns)
