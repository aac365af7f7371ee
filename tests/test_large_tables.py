"""What keeps work in proportion to the rows: no sort for a lookup or for the
quarantine, models that read the sales fact once, and tasks of bounded size."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meridian.operators.joins import lookup
from meridian.plans import jobs, operations, upkeep
from meridian.sources.store import TableStore

AS_OF = date(2026, 1, 1)
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_large_key_tables_are_looked_up_without_a_sort(spark, no_broadcast):
    lines, keys = spark.range(40).select((F.col("id") % 9).alias("k")), spark.range(5).withColumnRenamed("id", "key")
    found = lookup(lines, keys, "k", "key", fold_text=False, small_right=True, max_rows=2)
    assert "ShuffledHashJoin" in _plan(found) and "Sort" not in _plan(found).replace("SortAggregate", "")
    assert found.count() == 40 and found.where("key is null").count() == sum(i % 9 >= 5 for i in range(40))


def test_deliveries_look_up_many_customer_keys_without_a_sort(spark, no_broadcast, scratch, monkeypatch):
    monkeypatch.setattr(upkeep, "KEY_LOOKUP_ROW_LIMIT", 1)
    written = {}
    write = upkeep.write_snapshot
    monkeypatch.setattr(upkeep, "write_snapshot", lambda s, path, df: (written.update({path: _plan(df)}), write(s, path, df)))
    customers = spark.range(4).select(F.col("id").alias("cst_id"))
    sales = spark.range(6).select(*[
        (F.col("id") if f.name == "sls_cust_id" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in upkeep.RAW_SCHEMAS["crm_sales_details"].fields])
    upkeep.deliver_sales(spark, scratch, customers, sales)
    assert "ShuffledHashJoin" in written[f"{scratch}/sales"]
    assert upkeep.keyed_sales(spark, scratch).where("customer_key is not null").count() == 4


def test_quarantine_is_written_without_sorting_the_rows(spark, sf0001, scratch, monkeypatch):
    before, seen = spark.conf.get(WRITERS), []
    tag = jobs.tag_rejects
    monkeypatch.setattr(jobs, "tag_rejects", lambda *x: (seen.append(spark.conf.get(WRITERS)), tag(*x))[1])
    spark.conf.set(WRITERS, "0")
    try:
        jobs.load_bronze(spark, sf0001, scratch)
        assert set(seen) == {"2"} and spark.conf.get(WRITERS) == "0"
    finally:
        spark.conf.set(WRITERS, before)


@pytest.fixture()
def fact(spark):
    """Made-up sales of 60 customers over three years."""
    return spark.range(600).select(
        (F.col("id") % 60 + 1).alias("customer_key"), (F.col("id") % 7).alias("product_key"),
        F.col("id").cast("string").alias("order_number"), (F.col("id") % 50 + 1).alias("sales_amount"),
        F.date_add(F.lit(date(2023, 1, 1)), (F.col("id") * 37 % 1000).cast("int")).alias("order_date"),
        (F.col("id") % 3 + 1).cast("int").alias("quantity"))


def test_orders_are_shared_among_as_many_tasks_as_their_lines_need(fact, monkeypatch):
    monkeypatch.setattr(operations, "LINES_PER_TASK", 50)
    sizes = operations.basket_sizes(fact.withColumn("order_number", F.expr("cast(order_number div 4 as string)")), 600)
    assert "hashpartitioning(order_number" in (plan := _plan(sizes)) and ", 12), REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in sizes.collect()] == [(4, 150, 600)]


def test_country_report_looks_up_customers_rather_than_lines(spark, no_broadcast):
    """Made-up lines: an order of two customers, lines without a customer or with an unknown one."""
    spark.createDataFrame([("A", 1, 10), ("A", 2, 5), ("B", 1, None), ("B", 1, 4), ("C", None, 7), ("D", 3, 1), ("E", 9, 3)],
                          "order_number string, customer_key long, sales_amount int").createOrReplaceTempView("fact_sales")
    spark.createDataFrame([(1, "Chad"), (2, "Chad"), (3, None), (5, "Peru")],
                          "customer_key long, country string").createOrReplaceTempView("dim_customers")
    report = spark.sql(upkeep.REPORT_VIEWS["revenue_by_country"].replace("gold.", ""))
    assert {tuple(r) for r in report.collect()} == {("Chad", 2, 2, 19), (None, 2, 3, 11)}
    revenue = report.groupBy().sum("revenue")._jdf.queryExecution().optimizedPlan().toString()
    assert revenue.count("Join") == 1
    assert "Aggregate [customer_key" in revenue.split("Join")[1]


def test_stored_tables_are_compressed_well(spark, scratch):
    written = TableStore(spark, scratch).write(spark.range(9), "run", "gold", "numbers")
    files = [*Path(written.path).glob("*.parquet")]
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
