"""Version history (slowly changing dimension, type 2) operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.settings import checkpoint_dir


def next_start_minus_one(partition: Sequence[Column], order: Sequence[Column],
                         start: Column) -> Column:
    """End date of a version: the day before the next version of the same
    entity starts; NULL (open) for the last version."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return F.date_sub(F.lead(start).over(window), 1)


def derive_validity(df: DataFrame, partition: Sequence[Column], order: Sequence[Column],
                    start: str, end: str) -> DataFrame:
    """Rebuild ``end`` from the start of each entity's next version."""
    return df.withColumn(end, next_start_minus_one(partition, order, F.col(start)))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions that are still open (NULL end date)."""
    return df.where(F.col(end).isNull())


def next_in_group(df: DataFrame, key: Column, order: Sequence[Column], value: str,
                  name: str) -> DataFrame:
    """``df`` with ``name`` = ``value`` of the next row of the same ``key``
    under ``order`` (NULL for the last row), without letting one key's rows
    overload a task.

    Rows are range-sorted on (key, order...), so a hot key is spread over many
    partitions; the next row is found inside each partition, and the last row
    of a key in a partition takes the first row of the next partition when
    that row continues the same key (one small row per partition, broadcast).
    """
    keyed = df.withColumn("_nk", key)
    checkpoint_dir(df.sparkSession)
    tagged = keyed.orderBy(F.col("_nk"), *order).select(
        F.spark_partition_id().alias("_np"), F.monotonically_increasing_id().alias("_nm"),
        *[F.col(c) for c in keyed.columns]).checkpoint(eager=True)
    inside = Window.partitionBy("_np", "_nk").orderBy("_nm")
    local = tagged.withColumn(name, F.lead(value).over(inside)) \
        .withColumn("_nlast", F.row_number().over(inside.orderBy(F.col("_nm").desc())) == 1)
    firsts = tagged.groupBy("_np").agg(F.min_by(F.struct("_nk", value), "_nm").alias("_f"))
    following = Window.orderBy("_np")
    bridges = firsts.select(
        F.col("_np").alias("_bp"),
        F.lead("_f").over(following).alias("_nf"))
    joined = local.join(F.broadcast(bridges), local["_np"] == bridges["_bp"], "left")
    carried = F.when(F.col("_nlast") & F.col("_nf._nk").eqNullSafe(F.col("_nk")),
                     F.col(f"_nf.{value}"))
    return joined.withColumn(name, F.coalesce(F.col(name), carried)) \
        .drop("_np", "_nm", "_nk", "_nlast", "_bp", "_nf")
