"""Silver layer: one cleansing transform per raw extract.

Each transform is a single projection (plus a dedup for customers and a
key window for products), so Catalyst fuses it into the scan's code-generated
stage. Every transform stamps the run's load time on its rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import (
    category_of_product_key,
    decode_gender_code,
    decode_marital_status,
    decode_product_line,
    fold_key,
    null_future_date,
    parse_int_date,
    product_number_of_key,
    repair_amount,
    repair_price,
    standardize_country,
    standardize_gender,
    strip_carriage_returns,
    strip_key_prefix,
    strip_key_separator,
    trim_spaces,
)
from meridian.operators.dedup import dedup_latest
from meridian.operators.history import next_in_group
from meridian.operators.projection import drop_null_keys
from meridian.settings import DEFAULT_AS_OF
from meridian.sources.raw import read_source

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_first_name", "cst_last_name",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]



def customer_recency() -> list:
    """Latest record first; ties broken on the remaining raw columns,
    descending, NULLs last."""
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in CUSTOMER_COLUMNS[1:6]]


def load_time_column(loaded_at: datetime | None):
    """The load time as a zone-less timestamp literal (now when not given)."""
    return F.lit(loaded_at or datetime.now()).cast("timestamp_ntz").alias("dwh_create_date")


def cleanse_customer_fields(df: DataFrame, *extra: str) -> DataFrame:
    """Per-row cleansing of CRM customers: names trimmed, codes decoded;
    ``extra`` columns are carried through unchanged."""
    return df.select(
        "cst_id", "cst_key",
        trim_spaces("cst_first_name").alias("cst_first_name"),
        trim_spaces("cst_last_name").alias("cst_last_name"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_gender_code("cst_gndr").alias("cst_gndr"),
        "cst_create_date", *extra)


def silver_customers(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """One latest record per non-NULL customer id, names trimmed, codes decoded."""
    latest = dedup_latest(drop_null_keys(df, ["cst_id"]), ["cst_id"], customer_recency())
    return cleanse_customer_fields(latest).select("*", load_time_column(loaded_at))


def product_version_order() -> list:
    """Versions of one product: by start date (NULL first), then id."""
    return [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc()]


def silver_products(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Every product version: key split into category and product number, cost
    defaulted to 0, line decoded, end dates rebuilt from the next version.

    Versions are grouped by the raw (unsplit) key, compared ignoring case and
    trailing spaces, before the key is split, so the ordering never sees the
    shortened key. A key with very many versions is spread over tasks.
    """
    with_next = next_in_group(df, fold_key("prd_key"), product_version_order(),
                              "prd_start_dt", "_next_start")
    return with_next.select(
        "prd_id",
        category_of_product_key("prd_key").alias("cat_id"),
        product_number_of_key("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        "prd_start_dt",
        F.date_sub("_next_start", 1).alias("prd_end_dt"),
        load_time_column(loaded_at))


def silver_sales(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Every sales line: integer dates parsed, amount and price repaired from
    the raw values of each other. A pure projection: no shuffle."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return df.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount(s, q, p).alias(s),
        F.col(q),
        repair_price(s, q, p).alias(p),
        load_time_column(loaded_at))


def silver_demographics(df: DataFrame, as_of: date, loaded_at: datetime | None = None) -> DataFrame:
    """ERP demographics: NAS prefix stripped, future birth dates nulled, gender standardised."""
    return df.select(
        strip_key_prefix("cid").alias("cid"),
        null_future_date("bdate", as_of).alias("bdate"),
        standardize_gender("gen").alias("gen"),
        load_time_column(loaded_at))


def silver_locations(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """ERP locations: hyphens removed from the key, country codes standardised."""
    return df.select(
        strip_key_separator("cid").alias("cid"),
        standardize_country("cntry").alias("cntry"),
        load_time_column(loaded_at))


def silver_categories(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Category lookup with CRs removed from the maintenance flag."""
    return df.select(
        "id", "cat", "subcat",
        strip_carriage_returns("maintenance").alias("maintenance"),
        load_time_column(loaded_at))


# --- the silver tables as queries over the raw extracts in ``root`` ----------

def cleansed_customers(spark: SparkSession, root: str) -> DataFrame:
    """silver_customers over the raw CRM customers."""
    return silver_customers(read_source(spark, root, "crm_cust_info"))


def cleansed_products(spark: SparkSession, root: str) -> DataFrame:
    """silver_products over the raw CRM product versions."""
    return silver_products(read_source(spark, root, "crm_prd_info"))


def cleansed_sales(spark: SparkSession, root: str) -> DataFrame:
    """silver_sales over the raw CRM sales lines."""
    return silver_sales(read_source(spark, root, "crm_sales_details"))


def cleansed_demographics(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """silver_demographics over the raw ERP demographics."""
    return silver_demographics(read_source(spark, root, "erp_cust_az12"), as_of)


def cleansed_locations(spark: SparkSession, root: str) -> DataFrame:
    """silver_locations over the raw ERP locations."""
    return silver_locations(read_source(spark, root, "erp_loc_a101"))


def cleansed_categories(spark: SparkSession, root: str) -> DataFrame:
    """silver_categories over the raw ERP category lookup."""
    return silver_categories(read_source(spark, root, "erp_px_cat_g1v2"))


# Reference SQL (DuckDB dialect) for the silver transforms over the raw
# tables, used by the tests to check the DataFrame code independently.
# Text is trimmed of U+0020 only: trim(x, ' '), rtrim(x, ' '). Reports use the
# default as_of date.

SILVER_CUSTOMERS_SQL = """
select cst_id, cst_key,
       trim(cst_first_name, ' ') as cst_first_name,
       trim(cst_last_name, ' ') as cst_last_name,
       case upper(trim(cst_marital_status, ' ')) when 'M' then 'Married' when 'S' then 'Single'
            else 'N/A' end as cst_marital_status,
       case upper(trim(cst_gndr, ' ')) when 'M' then 'Male' when 'F' then 'Female'
            else 'N/A' end as cst_gndr,
       cst_create_date
from (select *, row_number() over (
          partition by cst_id
          order by cst_create_date desc nulls last, cst_key desc nulls last,
                   cst_first_name desc nulls last, cst_last_name desc nulls last,
                   cst_marital_status desc nulls last, cst_gndr desc nulls last) as rn
      from crm_cust_info where cst_id is not null) ranked
where rn = 1
"""

SILVER_PRODUCTS_SQL = """
select prd_id,
       replace(substr(raw_key, 1, 5), '-', '_') as cat_id,
       substr(raw_key, 7) as prd_key,
       prd_nm,
       coalesce(prd_cost, 0) as prd_cost,
       case upper(rtrim(prd_line, ' ')) when 'M' then 'Mountain' when 'R' then 'Road'
            when 'S' then 'Other Sales' when 'T' then 'Touring' else 'N/A' end as prd_line,
       prd_start_dt,
       lead(prd_start_dt) over (partition by upper(rtrim(raw_key, ' '))
                                order by prd_start_dt asc nulls first, prd_id asc) - 1 as prd_end_dt
from (select prd_id, prd_key as raw_key, prd_nm, prd_cost, prd_line, prd_start_dt
      from crm_prd_info) p
"""


def _int_date_sql(column: str) -> str:
    text = f"cast({column} as varchar)"
    return (f"case when length({text}) = 8 then "
            f"cast(try_strptime({text}, '%Y%m%d') as date) end as {column}")


_LINE_TOTAL_SQL = "cast(sls_quantity as bigint) * abs(cast(sls_price as bigint))"

SILVER_SALES_SQL = f"""
select sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')},
       {_int_date_sql('sls_ship_dt')},
       {_int_date_sql('sls_due_dt')},
       case when sls_sales is null or sls_sales <= 0
                 or (sls_quantity is not null and sls_price is not null
                     and cast(sls_sales as bigint) <> {_LINE_TOTAL_SQL})
            then case when {_LINE_TOTAL_SQL} between -2147483648 and 2147483647
                      then cast({_LINE_TOTAL_SQL} as integer) end
            else sls_sales end as sls_sales,
       sls_quantity,
       case when sls_price is null or sls_price <= 0
            then cast(cast(sls_sales as bigint) // nullif(cast(sls_quantity as bigint), 0) as integer)
            else sls_price end as sls_price
from crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
select case when upper(cid) like 'NAS%' then substr(cid, 4) else cid end as cid,
       case when bdate <= DATE '{DEFAULT_AS_OF.isoformat()}' then bdate end as bdate,
       case when upper(trim(replace(gen, chr(13), ''), ' ')) in ('F', 'FEMALE') then 'Female'
            when upper(trim(replace(gen, chr(13), ''), ' ')) in ('M', 'MALE') then 'Male'
            else 'N/A' end as gen
from erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
select replace(cid, '-', '') as cid,
       case when upper(trim(replace(cntry, chr(13), ''), ' ')) = 'DE' then 'Germany'
            when upper(trim(replace(cntry, chr(13), ''), ' ')) in ('US', 'USA') then 'United States'
            when cntry is null or trim(replace(cntry, chr(13), ''), ' ') = '' then 'N/A'
            else replace(cntry, chr(13), '') end as cntry
from erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
select id, cat, subcat, replace(maintenance, chr(13), '') as maintenance
from erp_px_cat_g1v2
"""
