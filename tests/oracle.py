"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from meridian.sources.schemas import SIDE_SCHEMAS, SOURCE_TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in (*SOURCE_TABLES, *SIDE_SCHEMAS):
            con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
        cur = con.execute(sql)
        columns = [d[0] for d in cur.description]
        return columns, cur.fetchall()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, root: str, sql: str, drop: tuple[str, ...] = (),
                     digits: int = 6) -> None:
    """Spark result and DuckDB result hold the same rows (as multisets) and
    the same column names, ignoring the columns in ``drop``."""
    columns, expected = duckdb_rows(root, sql)
    keep = [i for i, c in enumerate(columns) if c not in drop]
    spark_cols = [c for c in spark_df.columns if c not in drop]
    assert spark_cols == [columns[i] for i in keep], (spark_cols, columns)
    got = [tuple(r[c] for c in spark_cols) for r in spark_df.collect()]
    want = [tuple(row[i] for i in keep) for row in expected]
    g, w = normalized(got, digits), normalized(want, digits)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
