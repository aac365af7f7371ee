"""Merges into stored tables obey their laws: the result equals the batch
transform over all rows, for any batch order, and re-applying a batch
changes nothing."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meridian.plans import incremental
from meridian.plans.model import Warehouse
from meridian.plans.silver import silver_customers, silver_products
from meridian.sources import store
from meridian.sources.raw import read_source


def _rows(df, drop=("dwh_create_date",)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _year_batches(df, column, years):
    year = F.year(column)
    parts = [df.where(year <= years[0])]
    parts += [df.where(year == y) for y in years[1:-1]]
    parts.append(df.where((year >= years[-1]) | F.col(column).isNull()))
    return parts


def test_customer_merge_equals_silver_in_any_order(spark, scratch, sf0001):
    raw = read_source(spark, sf0001, "crm_cust_info")
    expected = _rows(silver_customers(raw))
    batches = _year_batches(raw, "cst_create_date", [2019, 2020, 2021, 2022, 2023, 2024])
    for order, name in ((batches, "forward"), (batches[::-1], "backward")):
        table = f"{scratch}/{name}"
        for b in order:
            result = incremental.merge_customers(spark, table, b)
        assert _rows(result) == expected
    again = incremental.merge_customers(spark, f"{scratch}/forward", batches[2])
    assert _rows(again, drop=()) == _rows(
        incremental.read_snapshot(spark, f"{scratch}/forward",
                                  incremental.CUSTOMER_STORE_SCHEMA, version=6)
        .transform(lambda d: incremental.cleanse_customer_fields(d, "dwh_create_date")), drop=())


def test_product_merge_equals_silver_in_any_order(spark, scratch, sf0001):
    raw = read_source(spark, sf0001, "crm_prd_info")
    expected = _rows(silver_products(raw))
    years = sorted(r[0] for r in raw.select(F.year("prd_start_dt")).distinct().collect()
                   if r[0] is not None)
    batches = [raw.where(F.year("prd_start_dt") == y) for y in years]
    for order, name in ((batches, "forward"), (batches[::-1], "backward")):
        for b in order:
            result = incremental.merge_product_versions(spark, f"{scratch}/{name}", b)
        assert _rows(result) == expected
    again = incremental.merge_product_versions(spark, f"{scratch}/forward", batches[0])
    assert _rows(again) == expected


def test_reloading_one_month_replaces_only_that_month(spark, scratch, sf0001):
    fact = Warehouse.from_root(spark, sf0001).fact_sales
    folder = f"{scratch}/fact"
    incremental.write_fact_by_month(fact, folder)
    full = {r.order_month: r for r in incremental.month_partition_summary(spark, folder).collect()}
    month = sorted(m for m in full if m is not None)[3]
    halved = fact.where(F.pmod(F.xxhash64("order_number"), F.lit(2)) == 0)
    incremental.write_fact_by_month(halved, folder, months=[month])
    after = {r.order_month: r for r in incremental.month_partition_summary(spark, folder).collect()}
    assert after[month].row_count < full[month].row_count
    assert {m: r for m, r in after.items() if m != month} == \
        {m: r for m, r in full.items() if m != month}
    incremental.write_fact_by_month(fact, folder)
    incremental.write_fact_by_month(fact, folder)
    again = {r.order_month: r for r in incremental.month_partition_summary(spark, folder).collect()}
    assert again == full
    assert sum(r.row_count for r in again.values()) == fact.count()


def test_emptied_and_undated_months_can_be_reloaded(spark, scratch, sf0001):
    fact = Warehouse.from_root(spark, sf0001).fact_sales
    folder = f"{scratch}/fact"
    months = lambda: {r.order_month: r.row_count
                      for r in incremental.month_partition_summary(spark, folder).collect()}
    incremental.write_fact_by_month(fact, folder)
    full = months()
    gone = sorted(m for m in full if m is not None)[5]
    incremental.write_fact_by_month(fact.where("false"), folder, months=[gone])
    assert months() == {m: n for m, n in full.items() if m != gone}
    incremental.write_fact_by_month(fact.where("order_date is null").limit(1), folder, months=[None])
    assert months() == {m: 1 if m is None else n for m, n in full.items() if m != gone}
    incremental.write_fact_by_month(fact.where("order_date is null"), folder)
    assert months() == {None: full[None]}


def test_a_month_is_replaced_though_the_clock_was_set_back(spark, scratch, sf0001, monkeypatch):
    fact = Warehouse.from_root(spark, sf0001).fact_sales
    folder = f"{scratch}/fact"
    incremental.write_fact_by_month(fact, folder)
    monkeypatch.setattr(incremental, "datetime", _LongAgo)
    monkeypatch.setattr(store, "datetime", _LongAgo)
    incremental.write_fact_by_month(fact.limit(3), folder)
    assert incremental.read_fact_by_month(spark, folder).count() == 3


def test_an_unreadable_table_is_not_taken_for_an_empty_one(spark, scratch):
    spark.createDataFrame([("x",)], "a string").write.text(f"{scratch}/t/manifest")
    with pytest.raises(Exception, match="(?i)parquet"):
        incremental.snapshot_versions(spark, f"{scratch}/t")
    assert incremental.snapshot_versions(spark, f"{scratch}/none") == []


class _LongAgo(datetime):
    @classmethod
    def now(cls, tz=None):
        return cls(2001, 1, 1, tzinfo=tz)
