"""Silver and gold tables against the reference SQL, on the regular and the
odd (NULL-heavy, repeated-key) extracts."""

from __future__ import annotations

import os

import pytest

from meridian.plans import gold, silver
from meridian.plans.model import Warehouse
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    return root, Warehouse.from_root(spark, root)


@pytest.mark.parametrize("table, sql", [
    ("customers", silver.SILVER_CUSTOMERS_SQL),
    ("products", silver.SILVER_PRODUCTS_SQL),
    ("sales", silver.SILVER_SALES_SQL),
    ("demographics", silver.SILVER_DEMOGRAPHICS_SQL),
    ("locations", silver.SILVER_LOCATIONS_SQL),
    ("categories", silver.SILVER_CATEGORIES_SQL),
])
def test_silver_matches_reference(case, table, sql):
    root, w = case
    assert_same_rows(getattr(w, table), root, sql, drop=("dwh_create_date",))


@pytest.mark.parametrize("table, sql", [
    ("dim_customers", gold.DIM_CUSTOMERS_SQL),
    ("dim_products", gold.DIM_PRODUCTS_SQL),
    ("fact_sales", gold.FACT_SALES_SQL),
])
def test_gold_matches_reference(case, table, sql):
    root, w = case
    assert_same_rows(getattr(w, table), root, sql)


def test_one_load_time_per_run(case):
    _, w = case
    stamps = {r[0] for r in w.sales.select("dwh_create_date").distinct().collect()}
    assert len(stamps) == 1
