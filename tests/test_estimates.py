"""Sketches, samples, clustering and models checked against exact results,
brute force or held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meridian.plans import customers, profiling
from meridian.plans.model import Warehouse


@pytest.fixture(scope="module")
def star(spark, sf001):
    return Warehouse.from_root(spark, sf001)


def test_approx_profile_within_bounds(spark, sf001):
    exact = {(r.table_name, r.column_name): r for r in profiling.column_profile(spark, sf001).collect()}
    for r in profiling.approx_column_profile(spark, sf001).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r.rows, r.nulls) == (e.rows, e.nulls)
        bound = 1 if e.distinct_values < 20 else 0.05 * e.distinct_values
        assert abs(r.approx_distinct - e.distinct_values) <= bound, r


def test_approx_customers_by_month_within_five_percent(star):
    fact = star.fact_sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    exact = {r[0]: r[1] for r in fact.groupBy(F.trunc("order_date", "month"))
             .agg(F.count_distinct("customer_key")).collect()}
    for r in profiling.distinct_customers_by_month(star.fact_sales).collect():
        assert abs(r.approx_customers - exact[r.order_month]) <= 0.05 * exact[r.order_month]


def test_order_value_quantiles_are_values_near_their_rank(star):
    orders = star.fact_sales.groupBy("order_number").agg(
        F.coalesce(F.sum(F.col("sales_amount").cast("long")), F.lit(0)).alias("v"),
        F.min("order_date").alias("d")).where(F.col("d").isNotNull())
    values: dict[int, list[int]] = {}
    for r in orders.select(F.year("d").alias("y"), "v").collect():
        values.setdefault(r.y, []).append(r.v)
    for r in profiling.order_value_quantiles(star.fact_sales).collect():
        vs = sorted(values[r.order_year])
        assert r.orders == len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vs) + 1


def test_heavy_products_found_and_light_ones_not(star):
    fact = star.fact_sales.where(F.col("product_key").isNotNull())
    n = fact.count()
    counts = {r[0]: r[1] for r in fact.groupBy("product_key").count().collect()}
    reported = {r.product_key: r.est_lines for r in profiling.heavy_products(star.fact_sales).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(reported)
    assert all(counts[p] >= 0.009 * n for p in reported)
    assert all(abs(reported[p] - counts[p]) <= 0.001 * n for p in reported)


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    first = profiling.sample_sales_by_category(spark, sf001, seed=11).collect()
    again = profiling.sample_sales_by_category(spark, sf001, seed=11).collect()
    assert Counter(first) == Counter(again)
    w = Warehouse.from_root(spark, sf001)
    strata = Counter(r.category for r in w.fact_sales.join(
        w.dim_products.select("product_key", "category"), "product_key", "left").collect())
    got = Counter(r.category for r in first)
    for cat, n in strata.items():
        assert abs(got.get(cat, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, cat
    fact_rows = Counter(tuple(r) for r in w.fact_sales.collect())
    for row, k in Counter(tuple(r)[1:] for r in first).items():
        assert fact_rows[row] >= k


def test_identity_clusters_equal_brute_force(spark, sf0001):
    w = Warehouse.from_root(spark, sf0001)
    custs = w.customers.collect()
    births = {}
    for d in w.demographics.where(F.col("bdate").isNotNull()).collect():
        births.setdefault(d.cid.rstrip(" ").upper(), set()).add(d.bdate)
    parent = {c.cst_id: c.cst_id for c in custs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owner = {}
    for c in custs:
        if c.cst_first_name is None or c.cst_last_name is None or c.cst_key is None:
            continue
        name = f"{c.cst_first_name.lower()} {c.cst_last_name.lower()}"
        for b in births.get(c.cst_key.rstrip(" ").upper(), ()):
            key = (name, b)
            if key in owner:
                a, z = find(owner[key]), find(c.cst_id)
                parent[max(a, z)] = min(a, z)
            else:
                owner[key] = c.cst_id
    roots = {c.cst_id: find(c.cst_id) for c in custs}
    sizes = Counter(roots.values())
    got = {r.cst_id: (r.cluster_id, r.cluster_size)
           for r in customers.identity_clusters(w.customers, w.demographics).collect()}
    assert got == {k: (v, sizes[v]) for k, v in roots.items()}


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    first = Counter(profiling.sample_sales_by_category(spark, sf001, seed=11).collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert Counter(profiling.sample_sales_by_category(spark, sf001, seed=11).collect()) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_size_check_moves_no_rows(spark):
    from meridian.operators.joins import is_bounded
    assert is_bounded(spark.range(5), 5) and not is_bounded(spark.range(6), 5)
