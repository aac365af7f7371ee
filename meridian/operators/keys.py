"""Dense surrogate keys and global ranks computed in parallel.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task. Instead the rows are range-partitioned and sorted by the key
order (a distributed sort), each row is tagged with its partition and its
position inside it, and that tagged result is checkpointed so the sampled
range boundaries are fixed once. Per-partition counts (one small row per
partition, so their size is bounded by the partition count, not the data)
are prefix-summed and broadcast back as offsets; the key is offset + position.

When the order covers every column, ties are exact duplicate rows, so the
keys are fully determined by the data, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.settings import checkpoint_dir

_PART, _MONO = "_key_part", "_key_mono"


def _positioned(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows, sorted if there is an order, tagged with (partition, 0-based position
    in partition), materialised in the checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order) if order else df).select(
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_MONO),
        *[F.col(c) for c in df.columns])
    return tagged.checkpoint(eager=True)


def assign_surrogate_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows 1..N in ``order``; ``name`` becomes the first column (bigint).
    With an empty ``order`` they are numbered as they are read, without a sort."""
    tagged = _positioned(df, order)
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), _PART)
                  .select((F.col("_offset") + local + 1).cast("long").alias(name),
                          *[F.col(c) for c in df.columns]))


def ntile_of_rank(rank: Column, total: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` group of a 1-based global rank among ``total`` rows:
    groups differ in size by at most one, larger groups first."""
    size = F.floor(total / F.lit(buckets))
    extra = total % F.lit(buckets)
    big_rows = extra * (size + 1)
    in_big = F.floor((rank - 1) / (size + 1)) + 1
    in_small = extra + F.floor((rank - big_rows - 1) / size) + 1
    return F.when(rank <= big_rows, in_big).otherwise(in_small).cast("int")


def running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str, total: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``value`` up to and including the row in
    ``order``, and ``total``, the sum over all rows. No task holds all rows."""
    tagged = _positioned(df, order)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = tagged.groupBy(_PART).agg(F.sum(value).alias("_sum")).select(
        _PART, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
        F.sum("_sum").over(everything).alias(total))
    local = Window.partitionBy(_PART).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, 0)
    return tagged.withColumn("_local", F.sum(value).over(local)).join(F.broadcast(offsets), _PART) \
        .select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name), total)
