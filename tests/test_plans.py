"""Physical plans: no Python UDFs, filters and projections reach the scan,
and no table-sized data is funnelled into a single partition."""

from __future__ import annotations

import re

import pytest

from meridian.plans import checks, customers, operations, revenue
from meridian.plans.gold import customer_dimension, product_dimension, sales_fact


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


QUERIES = [sales_fact, customer_dimension, product_dimension, revenue.revenue_by_category,
           customers.customer_order_summary, customers.rfm_scores, operations.product_pairs_in_orders,
           operations.sales_at_version_cost, checks.check_fact_grain]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf(spark, sf0001, query):
    plan = _formatted(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_filter_and_projection_reach_the_scan(spark, sf0001):
    plan = _formatted(checks.check_cost_present(spark, sf0001))
    assert "PushedFilters: [IsNull(prd_cost)]" in plan
    plan = _formatted(checks.check_key_prefix(spark, sf0001))
    assert "ReadSchema: struct<cid:string>" in plan


@pytest.mark.parametrize("query", [sales_fact, revenue.revenue_by_category,
                                   customer_dimension],
                         ids=["fact", "revenue_by_category", "dim_customers"])
def test_single_partition_only_over_partition_counts(spark, sf0001, query):
    plan = _formatted(query(spark, sf0001))
    blocks = re.split(r"\n\(\d+\) ", plan)
    for block in blocks:
        if block.startswith("Exchange") and "SinglePartition" in block:
            inputs = re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)
            names = {c.split("#")[0] for c in inputs.split(", ")}
            assert names <= {"_key_part", "_rows"}, block
