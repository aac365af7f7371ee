"""Jobs on a warehouse in use: erasure, repaired rejects, lasting keys, published reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.plans import customers, jobs, revenue, upkeep
from meridian.settings import DEFAULT_AS_OF
from meridian.sources.raw import read_raw_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def warehouse(spark, scratch, sf0001):
    jobs.refresh_warehouse(spark, sf0001, f"{scratch}/wh", DEFAULT_AS_OF)
    return f"{scratch}/wh"


def _number(value, prefix=False, hyphens=False):
    """A customer number as the ERP keys are compared: folded, without their decoration."""
    if value is None:
        return None
    value = value[3:] if prefix and value.upper().startswith("NAS") else value
    return (value.replace("-", "") if hyphens else value).rstrip(" ").upper()


def test_erased_customers_are_gone_from_every_layer(spark, warehouse, sf0001):
    raw = {name: df.toPandas() for name, df in read_raw_tables(spark, sf0001).by_name().items()}
    people = raw["crm_cust_info"]
    asked = {int(x) for x in people.cst_id.dropna() if int(x) % 10 == 7}
    numbers = {_number(k) for i, k in zip(people.cst_id, people.cst_key, strict=True) if i in asked and k is not None}
    gone = {
        "crm_cust_info": sum(i in asked or i != i and _number(k) in numbers
                             for i, k in zip(people.cst_id, people.cst_key, strict=True)),
        "erp_cust_az12": sum(_number(x, prefix=True) in numbers for x in raw["erp_cust_az12"].cid),
        "erp_loc_a101": sum(_number(x, hyphens=True) in numbers for x in raw["erp_loc_a101"].cid),
        "crm_sales_details": 0}
    lines = sum(x in asked for x in raw["crm_sales_details"].sls_cust_id)
    requests = spark.createDataFrame([(x,) for x in asked] + [(None,), (-1,)], "cst_id long")
    report, earlier = upkeep.erase_customers(spark, warehouse, requests, DEFAULT_AS_OF)
    assert _rows(report) == sorted((name, len(raw[name]), n, lines * (name == "crm_sales_details"))
                                   for name, n in gone.items())
    assert gone["crm_cust_info"] and gone["erp_loc_a101"] and lines
    for table, column in (("bronze.crm_cust_info", "cst_id"), ("silver.crm_cust_info", "cst_id"),
                          ("gold.dim_customers", "customer_id"), ("bronze.crm_sales_details", "sls_cust_id")):
        assert spark.table(table).where(F.col(column).isin(*asked)).isEmpty(), table
    assert spark.table("silver.crm_sales_details").count() == spark.table("bronze.crm_sales_details").count() > lines
    assert len(earlier) == 1 and not any(earlier[0] in f for f in spark.table("gold.fact_sales").inputFiles())
    again, _ = upkeep.erase_customers(spark, warehouse, requests, DEFAULT_AS_OF)
    assert all(r.rows_removed == r.rows_anonymised == 0 for r in again.collect())


def test_repaired_rejects_are_loaded_once_and_others_stay(spark, scratch, sf0001):
    tables = read_raw_tables(spark, sf0001).by_name()
    person = tables["crm_cust_info"].where("cst_id is not null").limit(1)
    tables["crm_cust_info"] = tables["crm_cust_info"].where("length(cst_last_name) <= 50").union(
        person.withColumn("cst_last_name", F.lit("é" * 60))).union(
        person.withColumns({"cst_last_name": F.lit("x" * 60), "cst_key": F.lit("k" * 51)}))
    jobs.run_refresh(spark, tables, f"{scratch}/wh", DEFAULT_AS_OF)
    rejects = spark.table("bronze.bronze_rejects").where("table_name <> 'crm_cust_info'").collect()
    first = {r.table_name: r for r in upkeep.reload_repaired_rejects(spark, f"{scratch}/wh", DEFAULT_AS_OF).collect()}
    people = first["crm_cust_info"]
    assert len(first) == 6 and (people.rejected_before, people.rows_reloaded, people.still_rejected) == (2, 1, 1)
    for name, r in first.items():
        assert r.rejected_before == r.rows_reloaded + r.still_rejected
        assert r.bronze_rows + r.still_rejected == tables[name].count()
    assert spark.table("bronze.crm_cust_info").where(F.col("cst_last_name") == "é" * 50).count() == 1
    left = spark.table("bronze.bronze_rejects").collect()
    assert ("x" * 60) in next(r.record for r in left if r.table_name == "crm_cust_info")
    sales = [r for r in rejects if r.table_name == "crm_sales_details"]
    assert sorted(sales) == sorted(r for r in left if r.table_name == "crm_sales_details") and sales
    again = upkeep.reload_repaired_rejects(spark, f"{scratch}/wh", DEFAULT_AS_OF)
    assert again.agg(F.sum("rows_reloaded")).first()[0] == 0


def test_customers_keep_their_keys(spark, scratch):
    sales_columns = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, " \
                    "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    line = lambda customer: ("o", "p", customer, 1, 1, 1, 1, 1, 1)
    sales = spark.createDataFrame([line(5), line(5), line(9), line(None), line(77)], sales_columns)
    deliver = lambda ids: upkeep.deliver_sales(
        spark, scratch, spark.createDataFrame([(i,) for i in ids], "cst_id long"), sales)
    table = lambda: _rows(upkeep.sales_lines_per_key(spark, scratch))
    deliver([9, 5, 5, None])
    assert table() == [(5, 1, 1, 2), (9, 2, 1, 1)]
    deliver([3, 9, 1])  # 5 is missing, but keeps its key and lines
    grown = [(1, 3, 2, 0), (3, 4, 2, 0), (5, 1, 1, 2), (9, 2, 1, 1)]
    assert table() == grown
    deliver([3, 9, 1])
    assert table() == grown
    deliver([])
    assert table() == grown
    assert upkeep.keyed_sales(spark, scratch).where("customer_key is null").count() == 2


def test_published_reports_follow_the_next_refresh(spark, scratch, sf0001):
    wh, tables = f"{scratch}/wh", read_raw_tables(spark, sf0001).by_name()
    jobs.run_refresh(spark, tables | {"crm_sales_details": tables["crm_sales_details"].limit(50)}, wh, DEFAULT_AS_OF)
    upkeep.publish_reports(spark)
    first = spark.table("gold.fact_sales").count()
    assert spark.sql("select sum(lines) from gold.revenue_by_month").first()[0] == first < 200
    jobs.run_refresh(spark, tables, wh, DEFAULT_AS_OF)
    fact, people, products = (spark.table(f"gold.{name}") for name in ("fact_sales", "dim_customers", "dim_products"))
    expected = {"customer_order_summary": customers.order_summary(fact),
                "revenue_by_category": revenue.category_revenue(fact, products),
                "revenue_by_country": revenue.country_revenue(fact, people),
                "revenue_by_month": revenue.month_revenue(fact),
                "top_products_per_category": revenue.top_products(fact, products)}
    for name, report in expected.items():
        published = spark.table(f"gold.{name}")
        assert published.columns == report.columns and _rows(published) == _rows(report), name
    totals = {r.report_name: r.revenue for r in upkeep.published_report_totals(spark).collect()}
    assert len({totals[n] for n in totals if n.startswith("revenue_by_")}) == 1
