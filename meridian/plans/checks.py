"""The warehouse's 22 data-quality checks.

Each rule takes the table it inspects and returns its violations; no rows is
a pass. The fifteen silver rules run on the raw extract (or on cleansed
sales for the arithmetic and date rules) as standalone queries, and on the
silver tables inside the quality report. The seven gold rules run on the
dimensions and the fact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.money import line_total
from meridian.operators.quality import (
    duplicate_keys,
    null_values,
    out_of_order,
    rows_where,
    values_among,
    values_outside,
)
from meridian.plans.model import Warehouse
from meridian.plans.silver import silver_sales
from meridian.settings import DEFAULT_AS_OF, UNKNOWN
from meridian.sources.raw import read_source

# Labels that the silver decoders produce.
MARITAL_LABELS = ["Married", "Single", UNKNOWN]
GENDER_LABELS = ["Male", "Female", UNKNOWN]
PRODUCT_LINE_LABELS = ["Mountain", "Road", "Touring", "Other Sales", UNKNOWN]
# Country values that standardisation should have replaced.
UNSTANDARDIZED_COUNTRIES = ["USA", "US", "DE", ""]


# --- silver rules -----------------------------------------------------------

def customer_id_unique(cust: DataFrame) -> DataFrame:
    return duplicate_keys(cust, ["cst_id"])


def names_trimmed(cust: DataFrame) -> DataFrame:
    first, last = F.col("cst_first_name"), F.col("cst_last_name")
    return rows_where(cust, (first != F.trim(first)) | (last != F.trim(last)),
                      ["cst_first_name", "cst_last_name"])


def marital_domain(cust: DataFrame) -> DataFrame:
    return values_outside(cust, "cst_marital_status", MARITAL_LABELS)


def gender_domain(cust: DataFrame) -> DataFrame:
    return values_outside(cust, "cst_gndr", GENDER_LABELS)


def cost_present(prod: DataFrame) -> DataFrame:
    return null_values(prod, "prd_cost", ["prd_id", "prd_cost"])


def product_line_domain(prod: DataFrame) -> DataFrame:
    return values_outside(prod, "prd_line", PRODUCT_LINE_LABELS)


def validity_order(prod: DataFrame) -> DataFrame:
    return out_of_order(prod, "prd_start_dt", "prd_end_dt", ["prd_id", "prd_start_dt", "prd_end_dt"])


def arithmetic_broken(s: Column, q: Column, p: Column) -> Column:
    """Amount or price missing or not positive, or amount not ``q * |p|``
    (computed in 64 bits; a NULL quantity never makes that last test true)."""
    return (s.isNull() | (s <= 0) | p.isNull() | (p <= 0)
            | F.coalesce(s.cast("long") != line_total(q, p), F.lit(False)))


def sales_arithmetic(sales: DataFrame) -> DataFrame:
    bad = arithmetic_broken(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    return rows_where(sales, bad, ["sls_ord_num", "sls_sales", "sls_quantity", "sls_price"])


def sales_date_order(sales: DataFrame) -> DataFrame:
    o = F.col("sls_order_dt")
    return rows_where(sales, (o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt")),
                      ["sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt"])


def key_prefix(demo: DataFrame) -> DataFrame:
    return rows_where(demo, F.upper(F.col("cid")).startswith("NAS"), ["cid"])


def birthdate_not_future(demo: DataFrame, as_of: date) -> DataFrame:
    return rows_where(demo, F.col("bdate") > F.lit(as_of), ["bdate"])


def erp_gender_domain(demo: DataFrame) -> DataFrame:
    return values_outside(demo, "gen", GENDER_LABELS)


def key_separator(loc: DataFrame) -> DataFrame:
    return rows_where(loc, F.col("cid").contains("-"), ["cid"])


def country_standardized(loc: DataFrame) -> DataFrame:
    return values_among(loc, "cntry", UNSTANDARDIZED_COUNTRIES, include_null=True)


def no_carriage_return(cat: DataFrame) -> DataFrame:
    return rows_where(cat, F.col("maintenance").contains("\r"), ["maintenance"])


# --- gold rules -------------------------------------------------------------

def customer_key_unique(dim: DataFrame) -> DataFrame:
    return duplicate_keys(dim, ["customer_key"])


def customer_fanout(dim: DataFrame) -> DataFrame:
    return duplicate_keys(dim, ["customer_id"])


def gender_present(dim: DataFrame) -> DataFrame:
    return null_values(dim, "gender", ["customer_key", "gender"])


def product_key_unique(dim: DataFrame) -> DataFrame:
    return duplicate_keys(dim, ["product_key"])


def product_fanout(dim: DataFrame) -> DataFrame:
    return duplicate_keys(dim, ["product_number"], fold=["product_number"])


def fact_references(fact: DataFrame) -> DataFrame:
    return rows_where(fact, F.col("product_key").isNull() | F.col("customer_key").isNull(),
                      ["order_number", "product_key", "customer_key"])


def fact_grain(fact: DataFrame) -> DataFrame:
    return duplicate_keys(fact, ["order_number", "product_key"], fold=["order_number"])


# --- registry ---------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    name: str
    layer: str
    table: str
    rule: Callable[..., DataFrame]
    needs_as_of: bool = False

    def run(self, df: DataFrame, as_of: date) -> DataFrame:
        return self.rule(df, as_of) if self.needs_as_of else self.rule(df)


CHECKS: tuple[Check, ...] = (
    Check("check_customer_id_unique", "silver", "crm_cust_info", customer_id_unique),
    Check("check_names_trimmed", "silver", "crm_cust_info", names_trimmed),
    Check("check_marital_domain", "silver", "crm_cust_info", marital_domain),
    Check("check_gender_domain", "silver", "crm_cust_info", gender_domain),
    Check("check_cost_present", "silver", "crm_prd_info", cost_present),
    Check("check_product_line_domain", "silver", "crm_prd_info", product_line_domain),
    Check("check_validity_order", "silver", "crm_prd_info", validity_order),
    Check("check_sales_arithmetic", "silver", "crm_sales_details", sales_arithmetic),
    Check("check_sales_date_order", "silver", "crm_sales_details", sales_date_order),
    Check("check_key_prefix", "silver", "erp_cust_az12", key_prefix),
    Check("check_birthdate_not_future", "silver", "erp_cust_az12", birthdate_not_future, True),
    Check("check_erp_gender_domain", "silver", "erp_cust_az12", erp_gender_domain),
    Check("check_key_separator", "silver", "erp_loc_a101", key_separator),
    Check("check_country_standardized", "silver", "erp_loc_a101", country_standardized),
    Check("check_no_carriage_return", "silver", "erp_px_cat_g1v2", no_carriage_return),
    Check("check_customer_key_unique", "gold", "dim_customers", customer_key_unique),
    Check("check_customer_fanout", "gold", "dim_customers", customer_fanout),
    Check("check_gender_present", "gold", "dim_customers", gender_present),
    Check("check_product_key_unique", "gold", "dim_products", product_key_unique),
    Check("check_product_fanout", "gold", "dim_products", product_fanout),
    Check("check_fact_references", "gold", "fact_sales", fact_references),
    Check("check_fact_grain", "gold", "fact_sales", fact_grain),
)


# --- standalone queries over the raw extracts ----------------------------------

def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source(spark, root, name)


def check_customer_id_unique(spark: SparkSession, root: str) -> DataFrame:
    """On the raw customers: ids on more than one row."""
    return customer_id_unique(_raw(spark, root, "crm_cust_info"))


def check_names_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """On the raw customers: names with outer spaces."""
    return names_trimmed(_raw(spark, root, "crm_cust_info"))


def check_marital_domain(spark: SparkSession, root: str) -> DataFrame:
    """On the raw customers: marital status values outside the labels."""
    return marital_domain(_raw(spark, root, "crm_cust_info"))


def check_gender_domain(spark: SparkSession, root: str) -> DataFrame:
    """On the raw customers: gender values outside the labels."""
    return gender_domain(_raw(spark, root, "crm_cust_info"))


def check_cost_present(spark: SparkSession, root: str) -> DataFrame:
    """On the raw products: versions without a cost."""
    return cost_present(_raw(spark, root, "crm_prd_info"))


def check_product_line_domain(spark: SparkSession, root: str) -> DataFrame:
    """On the raw products: product line values outside the labels."""
    return product_line_domain(_raw(spark, root, "crm_prd_info"))


def check_validity_order(spark: SparkSession, root: str) -> DataFrame:
    """On the raw products: start after the source end date."""
    return validity_order(_raw(spark, root, "crm_prd_info"))


def check_sales_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """On silver sales: lines whose repair still leaves bad arithmetic."""
    return sales_arithmetic(silver_sales(_raw(spark, root, "crm_sales_details")))


def check_sales_date_order(spark: SparkSession, root: str) -> DataFrame:
    """On silver sales: lines ordered after shipping or due date."""
    return sales_date_order(silver_sales(_raw(spark, root, "crm_sales_details")))


def check_key_prefix(spark: SparkSession, root: str) -> DataFrame:
    """On the raw demographics: keys still prefixed NAS."""
    return key_prefix(_raw(spark, root, "erp_cust_az12"))


def check_birthdate_not_future(spark: SparkSession, root: str,
                               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """On the raw demographics: birth dates after ``as_of``."""
    return birthdate_not_future(_raw(spark, root, "erp_cust_az12"), as_of)


def check_erp_gender_domain(spark: SparkSession, root: str) -> DataFrame:
    """On the raw demographics: gender values outside the labels."""
    return erp_gender_domain(_raw(spark, root, "erp_cust_az12"))


def check_key_separator(spark: SparkSession, root: str) -> DataFrame:
    """On the raw locations: keys with a hyphen."""
    return key_separator(_raw(spark, root, "erp_loc_a101"))


def check_country_standardized(spark: SparkSession, root: str) -> DataFrame:
    """On the raw locations: country codes and blanks left unstandardised."""
    return country_standardized(_raw(spark, root, "erp_loc_a101"))


def check_no_carriage_return(spark: SparkSession, root: str) -> DataFrame:
    """On the raw categories: maintenance flags holding a CR."""
    return no_carriage_return(_raw(spark, root, "erp_px_cat_g1v2"))


def check_customer_key_unique(spark: SparkSession, root: str,
                              as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customer surrogate keys on more than one dimension row."""
    return customer_key_unique(Warehouse.from_root(spark, root, as_of).dim_customers)


def check_customer_fanout(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customer ids repeated in the dimension by multiple ERP matches."""
    return customer_fanout(Warehouse.from_root(spark, root, as_of).dim_customers)


def check_gender_present(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Dimension customers without a merged gender."""
    return gender_present(Warehouse.from_root(spark, root, as_of).dim_customers)


def check_product_key_unique(spark: SparkSession, root: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Product surrogate keys on more than one dimension row."""
    return product_key_unique(Warehouse.from_root(spark, root, as_of).dim_products)


def check_product_fanout(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Product numbers repeated in the product dimension."""
    return product_fanout(Warehouse.from_root(spark, root, as_of).dim_products)


def check_fact_references(spark: SparkSession, root: str,
                          as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows whose product or customer lookup failed."""
    return fact_references(Warehouse.from_root(spark, root, as_of).fact_sales)


def check_fact_grain(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Order and product pairs on more than one fact row."""
    return fact_grain(Warehouse.from_root(spark, root, as_of).fact_sales)


# Reference SQL (DuckDB dialect) for the standalone checks over the raw tables.
_FOLD = "upper(rtrim({c}, ' '))"


def _outside_sql(table: str, column: str, labels: list[str]) -> str:
    allowed = ", ".join(f"'{v.upper()}'" for v in labels)
    fold = _FOLD.format(c=column)
    return (f"select min({column}) as {column} from {table} "
            f"where {column} is not null and {fold} not in ({allowed}) group by {fold}")


CHECK_CUSTOMER_ID_UNIQUE_SQL = """
select cst_id, count(*) as duplicate_count from crm_cust_info group by cst_id having count(*) > 1
"""
CHECK_NAMES_TRIMMED_SQL = """
select cst_first_name, cst_last_name from crm_cust_info
where cst_first_name <> trim(cst_first_name, ' ') or cst_last_name <> trim(cst_last_name, ' ')
"""
CHECK_MARITAL_DOMAIN_SQL = _outside_sql("crm_cust_info", "cst_marital_status", MARITAL_LABELS)
CHECK_GENDER_DOMAIN_SQL = _outside_sql("crm_cust_info", "cst_gndr", GENDER_LABELS)
CHECK_COST_PRESENT_SQL = "select prd_id, prd_cost from crm_prd_info where prd_cost is null"
CHECK_PRODUCT_LINE_DOMAIN_SQL = _outside_sql("crm_prd_info", "prd_line", PRODUCT_LINE_LABELS)
CHECK_VALIDITY_ORDER_SQL = """
select prd_id, prd_start_dt, prd_end_dt from crm_prd_info where prd_start_dt > prd_end_dt
"""
CHECK_KEY_PREFIX_SQL = "select cid from erp_cust_az12 where upper(cid) like 'NAS%'"
CHECK_BIRTHDATE_NOT_FUTURE_SQL = (
    f"select bdate from erp_cust_az12 where bdate > DATE '{DEFAULT_AS_OF.isoformat()}'")
CHECK_ERP_GENDER_DOMAIN_SQL = _outside_sql("erp_cust_az12", "gen", GENDER_LABELS)
CHECK_KEY_SEPARATOR_SQL = "select cid from erp_loc_a101 where cid like '%-%'"
CHECK_COUNTRY_STANDARDIZED_SQL = """
select min(cntry) as cntry from erp_loc_a101
where upper(rtrim(cntry, ' ')) in ('USA', 'US', 'DE', '') or cntry is null
group by upper(rtrim(cntry, ' '))
"""
CHECK_NO_CARRIAGE_RETURN_SQL = (
    "select maintenance from erp_px_cat_g1v2 where contains(maintenance, chr(13))")


def _gold_check_sql(select: str) -> str:
    from meridian.plans.gold import STAR_SCHEMA_SQL
    return STAR_SCHEMA_SQL + select


CHECK_SALES_ARITHMETIC_SQL = _gold_check_sql("""
select sls_ord_num, sls_sales, sls_quantity, sls_price from silver_sales
where sls_sales is null or sls_sales <= 0 or sls_price is null or sls_price <= 0
   or cast(sls_sales as bigint) <> cast(sls_quantity as bigint) * abs(cast(sls_price as bigint))
""")
CHECK_SALES_DATE_ORDER_SQL = _gold_check_sql("""
select sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt from silver_sales
where sls_order_dt > sls_ship_dt or sls_order_dt > sls_due_dt
""")
CHECK_CUSTOMER_KEY_UNIQUE_SQL = _gold_check_sql(
    "select customer_key, count(*) as duplicate_count from dim_customers "
    "group by customer_key having count(*) > 1")
CHECK_CUSTOMER_FANOUT_SQL = _gold_check_sql(
    "select customer_id, count(*) as duplicate_count from dim_customers "
    "group by customer_id having count(*) > 1")
CHECK_GENDER_PRESENT_SQL = _gold_check_sql(
    "select customer_key, gender from dim_customers where gender is null")
CHECK_PRODUCT_KEY_UNIQUE_SQL = _gold_check_sql(
    "select product_key, count(*) as duplicate_count from dim_products "
    "group by product_key having count(*) > 1")
CHECK_PRODUCT_FANOUT_SQL = _gold_check_sql(
    "select min(product_number) as product_number, count(*) as duplicate_count from dim_products "
    "group by upper(rtrim(product_number, ' ')) having count(*) > 1")
CHECK_FACT_REFERENCES_SQL = _gold_check_sql(
    "select order_number, product_key, customer_key from fact_sales "
    "where product_key is null or customer_key is null")
CHECK_FACT_GRAIN_SQL = _gold_check_sql(
    "select min(order_number) as order_number, product_key, count(*) as duplicate_count "
    "from fact_sales group by upper(rtrim(order_number, ' ')), product_key having count(*) > 1")
