"""Declared schemas of the six source extracts and of the layers built from them.

Schemas are always declared, never inferred: a source that drifts fails loudly
instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
          "double": T.DoubleType(), "boolean": T.BooleanType()}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from ``name type, name type, ...`` (flat types only)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _struct(
        "cst_id bigint, cst_key string, cst_first_name string, cst_last_name string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"),
    "crm_prd_info": _struct(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date"),
    "crm_sales_details": _struct(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"),
    "erp_cust_az12": _struct("cid string, bdate date, gen string"),
    "erp_loc_a101": _struct("cid string, cntry string"),
    "erp_px_cat_g1v2": _struct("id string, cat string, subcat string, maintenance string"),
}

# Further tables of the CRM that reports read and the warehouse load does not.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "crm_price_list": _struct("prd_id bigint, list_price int"),
    "crm_order_arrivals": _struct("sls_ord_num string, arrived_at timestamp_ntz"),
}

LOAD_TIME = T.StructField("dwh_create_date", T.TimestampNTZType(), True)


def _silver(name: str) -> T.StructType:
    fields = []
    for f in RAW_SCHEMAS[name].fields:
        if name == "crm_sales_details" and f.name in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
            f = T.StructField(f.name, T.DateType(), True)
        fields.append(f)
        if name == "crm_prd_info" and f.name == "prd_id":
            fields.append(T.StructField("cat_id", T.StringType(), True))
    fields.append(LOAD_TIME)
    return T.StructType(fields)


SILVER_SCHEMAS: dict[str, T.StructType] = {name: _silver(name) for name in SOURCE_TABLES}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _struct(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, gender string, marital_status string, birthday date, country string, "
        "create_date date"),
    "dim_products": _struct(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, cost int, "
        "product_line string, start_date date"),
    "fact_sales": _struct(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "ship_date date, due_date date, sales_amount int, quantity int, price int"),
}

REJECTS_SCHEMA = _struct("table_name string, reason string, record string")


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``a bigint, b string``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
