"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meridian.operators.joins import broadcast_if_bounded
from meridian.settings import scratch_path

# Ids broadcast at most: one long each, about 40 MB as a hash table.
ID_BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(names: list[str]) -> list[str]:
    """Column names as references, so that a dot in one is not read as a field."""
    return [f"`{name.replace('`', '``')}`" for name in names]


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``id_col`` is not in ``ids``; rows without an id stay.

    The ids are broadcast after a count, so that the texts need no shuffle;
    a larger set is joined by a shuffle."""
    small = broadcast_if_bounded(saved(ids.select(id_col).distinct(), "ids"), ID_BROADCAST_ROWS)
    return docs.join(small, id_col, "left_anti").select(*quoted(docs.columns))
