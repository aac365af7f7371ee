"""Gold layer: customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys in a total order over all their columns,
computed in parallel (``assign_surrogate_key``) and frozen in the checkpoint
folder, so the keys a fact looks up are the keys the dimension shows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.text import prefer_source
from meridian.operators.history import current_versions
from meridian.operators.joins import KEY_LOOKUP_ROW_LIMIT, lookup
from meridian.operators.keys import assign_surrogate_key
from meridian.operators.projection import project_rename

CUSTOMER_DIM_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "gender",
                        "marital_status", "birthday", "country", "create_date"]
PRODUCT_DIM_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                       "subcategory", "maintenance", "cost", "product_line", "start_date"]
# Business names of the dimension and fact columns (source column -> name).
PRODUCT_NAMES = {"prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name",
                 "cat_id": "category_id", "cat": "category", "subcat": "subcategory",
                 "maintenance": "maintenance", "prd_cost": "cost", "prd_line": "product_line",
                 "prd_start_dt": "start_date"}
FACT_NAMES = {"sls_ord_num": "order_number", "product_key": "product_key",
              "customer_key": "customer_key", "sls_order_dt": "order_date",
              "sls_ship_dt": "ship_date", "sls_due_dt": "due_date", "sls_sales": "sales_amount",
              "sls_quantity": "quantity", "sls_price": "price"}
# Key order of the product dimension: start date, then id, then the rest as listed.
PRODUCT_KEY_ORDER = ["start_date", "product_id", "product_number", "product_name", "category_id",
                     "category", "subcategory", "maintenance", "cost", "product_line"]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers enriched from both ERP tables, before numbering.

    CRM decides who exists; ERP-only customers are left out. Several ERP
    matches multiply the customer's rows.
    """
    c = customers.alias("c")
    a = demographics.select(F.col("cid").alias("a_cid"), F.col("bdate").alias("a_bdate"),
                            F.col("gen").alias("a_gen"))
    loc = locations.select(F.col("cid").alias("l_cid"), F.col("cntry").alias("l_cntry"))
    joined = lookup(lookup(c, a, "cst_key", "a_cid"), loc, "cst_key", "l_cid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_first_name").alias("first_name"),
        F.col("cst_last_name").alias("last_name"),
        prefer_source("cst_gndr", "a_gen").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("a_bdate").alias("birthday"),
        F.col("l_cntry").alias("country"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered by customer id, then the other columns."""
    rows = customer_rows(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_DIM_COLUMNS]
    return assign_surrogate_key(rows, order, "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, before numbering."""
    current = current_versions(products, "prd_end_dt")
    cat = categories.select(F.col("id").alias("g_id"), "cat", "subcat", "maintenance")
    joined = lookup(current, cat, "cat_id", "g_id", small_right=True)
    return project_rename(joined, PRODUCT_NAMES)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered by start date, product id, then the rest."""
    rows = product_rows(products, categories)
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER]
    return assign_surrogate_key(rows, order, "product_key").select(
        "product_key", *PRODUCT_DIM_COLUMNS)


def fact_sales(sales: DataFrame, dim_products_df: DataFrame, dim_customers_df: DataFrame,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Every cleansed sales line with both surrogate keys looked up.

    A sale links to the product's current version whatever its order date; a
    failed lookup leaves the key NULL. Only two columns of each dimension are
    read, so the dimension scans are pruned to them. ``keep`` names extra
    sales columns carried through after the fact columns.
    """
    p = dim_products_df.select(F.col("product_number").alias("_pn"), "product_key")
    c = dim_customers_df.select(F.col("customer_id").alias("_cid"), "customer_key")
    # Dimensions are frozen (checkpointed or stored), so bounding their size
    # is a cheap read; small ones are broadcast and the sales side is never
    # shuffled for the lookups.
    by_product = lookup(sales, p, "sls_prd_key", "_pn", small_right=True,
                        max_rows=KEY_LOOKUP_ROW_LIMIT)
    joined = lookup(by_product, c, "sls_cust_id", "_cid", fold_text=False, small_right=True,
                    max_rows=KEY_LOOKUP_ROW_LIMIT)
    return project_rename(joined, {**FACT_NAMES, **{k: k for k in keep}})


def customer_dimension(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """The customer dimension built from the raw extracts in ``root``."""
    from meridian.plans.model import Warehouse
    return Warehouse.from_root(spark, root, *([as_of] if as_of else [])).dim_customers


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension built from the raw extracts in ``root``."""
    from meridian.plans.model import Warehouse
    return Warehouse.from_root(spark, root).dim_products


def sales_fact(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """The sales fact built from the raw extracts in ``root``."""
    from meridian.plans.model import Warehouse
    return Warehouse.from_root(spark, root, *([as_of] if as_of else [])).fact_sales


# Reference SQL (DuckDB dialect): the silver tables and the star schema as
# common table expressions over the raw tables. A report's reference query
# is this prefix followed by its own SELECT.

def star_schema_sql(source_ctes: str = "") -> str:
    """The star schema as CTEs; ``source_ctes`` may first redefine the raw
    tables (``name as (select ... from main.name ...),``)."""
    from meridian.plans import silver as s

    return f"""
with {source_ctes}
silver_customers as ({s.SILVER_CUSTOMERS_SQL}),
silver_products as ({s.SILVER_PRODUCTS_SQL}),
silver_sales as ({s.SILVER_SALES_SQL}),
silver_demographics as ({s.SILVER_DEMOGRAPHICS_SQL}),
silver_locations as ({s.SILVER_LOCATIONS_SQL}),
silver_categories as ({s.SILVER_CATEGORIES_SQL}),
dim_customers as (
  select row_number() over (order by customer_id asc nulls first,
           customer_number asc nulls first, first_name asc nulls first,
           last_name asc nulls first, gender asc nulls first, marital_status asc nulls first,
           birthday asc nulls first, country asc nulls first, create_date asc nulls first
         ) as customer_key, *
  from (select c.cst_id as customer_id, c.cst_key as customer_number,
               c.cst_first_name as first_name, c.cst_last_name as last_name,
               coalesce(nullif(c.cst_gndr, 'N/A'), a.gen, 'N/A') as gender,
               c.cst_marital_status as marital_status, a.bdate as birthday,
               l.cntry as country, c.cst_create_date as create_date
        from silver_customers c
        left join silver_demographics a on upper(rtrim(a.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
        left join silver_locations l on upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) rows_
),
dim_products as (
  select row_number() over (order by start_date asc nulls first, product_id asc nulls first,
           product_number asc nulls first, product_name asc nulls first,
           category_id asc nulls first, category asc nulls first, subcategory asc nulls first,
           maintenance asc nulls first, cost asc nulls first, product_line asc nulls first
         ) as product_key,
         product_id, product_number, product_name, category_id, category, subcategory,
         maintenance, cost, product_line, start_date
  from (select p.prd_id as product_id, p.prd_key as product_number, p.prd_nm as product_name,
               p.cat_id as category_id, g.cat as category, g.subcat as subcategory,
               g.maintenance, p.prd_cost as cost, p.prd_line as product_line,
               p.prd_start_dt as start_date
        from silver_products p
        left join silver_categories g on upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))
        where p.prd_end_dt is null) rows_
),
fact_sales as (
  select s.sls_ord_num as order_number, p.product_key, c.customer_key,
         s.sls_order_dt as order_date, s.sls_ship_dt as ship_date, s.sls_due_dt as due_date,
         s.sls_sales as sales_amount, s.sls_quantity as quantity, s.sls_price as price
  from silver_sales s
  left join dim_products p on upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
  left join dim_customers c on c.customer_id = s.sls_cust_id
)
"""


STAR_SCHEMA_SQL = star_schema_sql()

DIM_CUSTOMERS_SQL = STAR_SCHEMA_SQL + "select * from dim_customers"
DIM_PRODUCTS_SQL = STAR_SCHEMA_SQL + "select * from dim_products"
FACT_SALES_SQL = STAR_SCHEMA_SQL + "select * from fact_sales"
