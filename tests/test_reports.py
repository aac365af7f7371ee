"""Every report with reference SQL matches it, on the small scale and on the
odd extracts (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from meridian.plans import (
    arrivals,
    assortment,
    checks,
    customers,
    gold,
    incremental,
    jobs,
    operations,
    profiling,
    revenue,
)
from tests.oracle import assert_same_rows

REPORTS = [
    (revenue.revenue_by_category, revenue.REVENUE_BY_CATEGORY_SQL),
    (revenue.revenue_by_country, revenue.REVENUE_BY_COUNTRY_SQL),
    (revenue.revenue_by_month, revenue.REVENUE_BY_MONTH_SQL),
    (revenue.revenue_rollup_category, revenue.REVENUE_ROLLUP_CATEGORY_SQL),
    (revenue.revenue_pivot_year_line, revenue.REVENUE_PIVOT_YEAR_LINE_SQL),
    (revenue.top_products_per_category, revenue.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (revenue.yoy_growth_by_category, revenue.YOY_GROWTH_BY_CATEGORY_SQL),
    (revenue.running_revenue_by_month, revenue.RUNNING_REVENUE_BY_MONTH_SQL),
    (revenue.gross_margin_by_category, revenue.GROSS_MARGIN_BY_CATEGORY_SQL),
    (revenue.category_seasonality, revenue.CATEGORY_SEASONALITY_SQL),
    (customers.customer_order_summary, customers.CUSTOMER_ORDER_SUMMARY_SQL),
    (customers.top_customers_by_revenue, customers.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (customers.rfm_scores, customers.RFM_SCORES_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.monthly_active_customers, customers.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (customers.order_gaps_per_customer, customers.ORDER_GAPS_PER_CUSTOMER_SQL),
    (customers.customers_without_orders, customers.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (customers.unmatched_erp_customers, customers.UNMATCHED_ERP_CUSTOMERS_SQL),
    (customers.customer_match_coverage, customers.CUSTOMER_MATCH_COVERAGE_SQL),
    (customers.customer_history_scd2, customers.CUSTOMER_HISTORY_SCD2_SQL),
    (operations.shipping_performance, operations.SHIPPING_PERFORMANCE_SQL),
    (operations.late_shipments, operations.LATE_SHIPMENTS_SQL),
    (operations.basket_size_distribution, operations.BASKET_SIZE_DISTRIBUTION_SQL),
    (operations.product_pairs_in_orders, operations.PRODUCT_PAIRS_IN_ORDERS_SQL),
    (operations.sales_at_version_cost, operations.SALES_AT_VERSION_COST_SQL),
    (operations.product_cost_history, operations.PRODUCT_COST_HISTORY_SQL),
    (operations.version_overlap_check, operations.VERSION_OVERLAP_CHECK_SQL),
    (operations.products_without_category, operations.PRODUCTS_WITHOUT_CATEGORY_SQL),
    (operations.duplicate_sales_lines, operations.DUPLICATE_SALES_LINES_SQL),
    (operations.orphan_sales_by_month, operations.ORPHAN_SALES_BY_MONTH_SQL),
    (operations.reconcile_layers, operations.RECONCILE_LAYERS_SQL),
    (operations.sales_repair_summary, operations.SALES_REPAIR_SUMMARY_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (incremental.fact_sales_by_month, incremental.FACT_SALES_BY_MONTH_SQL),
    (gold.customer_dimension, gold.DIM_CUSTOMERS_SQL),
    (gold.product_dimension, gold.DIM_PRODUCTS_SQL),
    (gold.sales_fact, gold.FACT_SALES_SQL),
    (checks.check_customer_id_unique, checks.CHECK_CUSTOMER_ID_UNIQUE_SQL),
    (checks.check_names_trimmed, checks.CHECK_NAMES_TRIMMED_SQL),
    (checks.check_marital_domain, checks.CHECK_MARITAL_DOMAIN_SQL),
    (checks.check_gender_domain, checks.CHECK_GENDER_DOMAIN_SQL),
    (checks.check_cost_present, checks.CHECK_COST_PRESENT_SQL),
    (checks.check_product_line_domain, checks.CHECK_PRODUCT_LINE_DOMAIN_SQL),
    (checks.check_validity_order, checks.CHECK_VALIDITY_ORDER_SQL),
    (checks.check_sales_arithmetic, checks.CHECK_SALES_ARITHMETIC_SQL),
    (checks.check_sales_date_order, checks.CHECK_SALES_DATE_ORDER_SQL),
    (checks.check_key_prefix, checks.CHECK_KEY_PREFIX_SQL),
    (checks.check_birthdate_not_future, checks.CHECK_BIRTHDATE_NOT_FUTURE_SQL),
    (checks.check_erp_gender_domain, checks.CHECK_ERP_GENDER_DOMAIN_SQL),
    (checks.check_key_separator, checks.CHECK_KEY_SEPARATOR_SQL),
    (checks.check_country_standardized, checks.CHECK_COUNTRY_STANDARDIZED_SQL),
    (checks.check_no_carriage_return, checks.CHECK_NO_CARRIAGE_RETURN_SQL),
    (checks.check_customer_key_unique, checks.CHECK_CUSTOMER_KEY_UNIQUE_SQL),
    (checks.check_customer_fanout, checks.CHECK_CUSTOMER_FANOUT_SQL),
    (checks.check_gender_present, checks.CHECK_GENDER_PRESENT_SQL),
    (checks.check_product_key_unique, checks.CHECK_PRODUCT_KEY_UNIQUE_SQL),
    (checks.check_product_fanout, checks.CHECK_PRODUCT_FANOUT_SQL),
    (checks.check_fact_references, checks.CHECK_FACT_REFERENCES_SQL),
    (checks.check_fact_grain, checks.CHECK_FACT_GRAIN_SQL),
    (revenue.revenue_by_gender_age_band, revenue.REVENUE_BY_GENDER_AGE_BAND_SQL),
    (arrivals.late_arriving_orders, arrivals.LATE_ARRIVING_ORDERS_SQL),
    (arrivals.month_end_revenue_revisions, arrivals.MONTH_END_REVENUE_REVISIONS_SQL),
    (assortment.outlier_sales_lines, assortment.OUTLIER_SALES_LINES_SQL),
    (assortment.product_abc_classes, assortment.PRODUCT_ABC_CLASSES_SQL),
    (assortment.price_changes_by_product, assortment.PRICE_CHANGES_BY_PRODUCT_SQL),
    (jobs.load_bronze, jobs.LOAD_BRONZE_SQL),
    (jobs.load_silver, jobs.LOAD_SILVER_SQL),
    (jobs.refresh_warehouse, jobs.REFRESH_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
def test_report_matches_reference_sql(spark, data_root, scale, query, sql):
    root = os.path.join(data_root, scale)
    assert_same_rows(query(spark, root), root, sql)
