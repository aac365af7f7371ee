"""Dense surrogate keys and global ranks against an unpartitioned window.

The generated rows are made up for the tests and include NULLs and exact
duplicates.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from meridian.operators.keys import assign_surrogate_key, ntile_of_rank, running_sum

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
                min_size=0, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(1, 7))
def test_keys_equal_global_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    keyed = assign_surrogate_key(df, order, "k")
    got = sorted((r.k, r.a, r.b) for r in keyed.collect())
    expected = sorted((r.k, r.a, r.b) for r in df.select(
        F.row_number().over(Window.orderBy(*order)).alias("k"), "a", "b").collect())
    assert got == expected
    assert [k for k, _, _ in got] == list(range(1, len(rows) + 1))


def test_without_an_order_rows_are_numbered_as_they_are_read(spark):
    keyed = assign_surrogate_key(spark.range(100, 0, -1, numPartitions=7), [], "k")
    assert sorted((r.k, r.id) for r in keyed.collect()) == [(k, 101 - k) for k in range(1, 101)]


def _ntile(n: int, buckets: int) -> list[int]:
    size, extra = divmod(n, buckets)
    out = []
    for b in range(buckets):
        out += [b + 1] * (size + (1 if b < extra else 0))
    return out


def test_ntile_of_rank_matches_ntile(spark):
    for n in (1, 4, 5, 6, 11, 23):
        df = spark.range(1, n + 1).select(ntile_of_rank(F.col("id"), F.lit(n), 5).alias("t"))
        assert [r.t for r in df.orderBy(F.monotonically_increasing_id()).collect()] == \
            _ntile(n, 5)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "k1", "k2", None]),
                               st.integers(0, 30)), min_size=0, max_size=50),
       parts=st.integers(1, 5))
def test_next_in_group_spread_equals_window(spark, rows, parts):
    from meridian.operators.history import next_in_group
    # Made-up rows: a hot key holding most of them, plus NULL keys.
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)],
                               "k string, v int, i int").repartition(parts)
    order = [F.col("v").asc(), F.col("i").asc()]
    expected = Counter(tuple(r) for r in df.withColumn(
        "nxt", F.lead("v").over(Window.partitionBy("k").orderBy(*order))).collect())
    spread = next_in_group(df, F.col("k"), order, "v", "nxt")
    assert Counter(tuple(r) for r in spread.select("k", "v", "i", "nxt").collect()) == expected


def test_running_sum_equals_a_loop_over_sorted_rows(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    frame = spark.createDataFrame(rows, "id long, amount long").repartition(7)
    summed = running_sum(frame, [F.col("amount").desc(), F.col("id")], "amount", "reached", "total")
    reached, expected = 0, {}
    for i, amount in sorted(rows, key=lambda r: (-r[1], r[0])):
        reached += amount
        expected[i] = (reached, sum(a for _, a in rows))
    assert {r.id: (r.reached, r.total) for r in summed.collect()} == expected


def test_running_sum_of_no_rows(spark):
    empty = spark.createDataFrame([], "id long, amount long")
    assert running_sum(empty, [F.col("id")], "amount", "reached", "total").count() == 0
