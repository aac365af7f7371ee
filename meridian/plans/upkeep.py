"""Changes to a warehouse in use: erasing customers, taking repaired rows back in,
keeping surrogate keys, and publishing reports by name.

Erasing and repairing start from what the last refresh stored: its bronze tables
and its quarantine together are the extracts as they were delivered. They change
these rows and refresh the warehouse from them, into a run of its own that readers
see only once it is whole. So a job that was stopped can simply be run again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.keys import strip_key_prefix, strip_key_separator
from meridian.functions.text import fold_key, over_limit_reason
from meridian.operators.joins import KEY_LOOKUP_ROW_LIMIT, broadcast_if_bounded, key_table
from meridian.operators.keys import assign_surrogate_key
from meridian.plans.incremental import read_snapshot, snapshot_versions, write_snapshot
from meridian.plans.jobs import CORRUPT, REJECTS_TABLE, RefreshResult, run_refresh
from meridian.settings import TEXT_LIMIT
from meridian.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES, string_columns
from meridian.sources.store import TableStore

_WAS_REJECTED = "_was_rejected"


def delivered_rows(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a source as last delivered: its bronze table and, in their source
    form, its quarantined rows. An unreadable CSV row keeps its text."""
    schema = RAW_SCHEMAS[name]
    loaded = spark.table(f"bronze.{name}").withColumns(
        {CORRUPT: F.lit(None).cast("string"), _WAS_REJECTED: F.lit(False)})
    unreadable = F.col("reason") == "malformed"
    rejected = spark.table(f"bronze.{REJECTS_TABLE}").where(F.col("table_name") == name).select(
        F.from_json("record", schema).alias("row"),
        F.when(unreadable, F.col("record")).alias(CORRUPT), F.lit(True).alias(_WAS_REJECTED))
    return loaded.unionByName(rejected.select("row.*", CORRUPT, _WAS_REJECTED))


# --- repaired rejects -------------------------------------------------------------

# Names may be shortened; a shortened key or order number would name something else.
SHORTENED = {"crm_cust_info": ("cst_first_name", "cst_last_name"), "crm_prd_info": ("prd_nm",)}

RELOAD_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())] + [T.StructField(c, T.LongType()) for c in (
        "rejected_before", "rows_reloaded", "still_rejected", "bronze_rows", "silver_rows")])


def shorten_names(rows: DataFrame, name: str) -> DataFrame:
    """Rows whose text fits the limit once their names are cut to it, cut; others as they are."""
    cut = {c: F.substring(c, 1, TEXT_LIMIT) for c in SHORTENED.get(name, ())}
    if not cut:
        return rows
    others = [c for c in string_columns(RAW_SCHEMAS[name]) if c not in cut]
    fits = over_limit_reason(others, TEXT_LIMIT).isNull()
    return rows.withColumns({c: F.when(fits, value).otherwise(F.col(c)) for c, value in cut.items()})


def reload_repaired_rejects(spark: SparkSession, warehouse: str, as_of: date | None = None) -> DataFrame:
    """Shorten over-long names in the quarantine, load the rows that then fit into
    bronze, and rebuild and publish silver and gold. The others stay quarantined.
    One row per source; running it again reloads nothing."""
    before = {r.table_name: r["count"] for r in
              spark.table(f"bronze.{REJECTS_TABLE}").groupBy("table_name").count().collect()}
    result = run_refresh(spark, {name: shorten_names(delivered_rows(spark, name), name) for name in SOURCE_TABLES},
                         warehouse, as_of)
    silver_rows = {s["table_name"]: s["rows_out"] for s in result.silver_stats}
    return spark.createDataFrame(
        [(s["table_name"], n := before.get(s["table_name"], 0), n - s["rows_rejected"], s["rows_rejected"],
          s["rows_loaded"], silver_rows[s["table_name"]]) for s in result.bronze_stats], RELOAD_SCHEMA)


# --- erasure ------------------------------------------------------------------------

ERASED_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("rows_before", "rows_removed", "rows_anonymised")])


def erase_customers(spark: SparkSession, warehouse: str, requests: DataFrame,
                    as_of: date | None = None) -> tuple[DataFrame, list[str]]:
    """Remove the customers in ``requests`` (column cst_id) from every layer and the
    quarantine, and publish the warehouse without them.

    Their CRM records go, also those that bear only their customer number, and their
    ERP records; their sales lines stay, without the customer. Returns a row per
    table that holds customers, and the folders of earlier runs: these still hold the
    erased data and are to be deleted by whoever keeps the storage, as this library
    deletes nothing that an earlier run has written. Asking again changes nothing."""
    store = TableStore(spark, warehouse)
    earlier = [store.run_path(r.run_id) for r in store.audit().select("run_id").distinct().orderBy("run_id").collect()]
    ids = broadcast_if_bounded(requests.select(F.col("cst_id").alias("_id")).where("_id is not null").distinct(),
                               KEY_LOOKUP_ROW_LIMIT)
    rows = {name: delivered_rows(spark, name) for name in SOURCE_TABLES}
    customers, sales = rows["crm_cust_info"], rows["crm_sales_details"]
    numbers = broadcast_if_bounded(
        customers.join(ids, customers["cst_id"] == F.col("_id"), "left_semi")
        .select(fold_key("cst_key").alias("_number")).where("_number is not null").distinct(), KEY_LOOKUP_ROW_LIMIT)

    def without(table: DataFrame, number: F.Column) -> DataFrame:
        return table.join(numbers, fold_key(number) == F.col("_number"), "left_anti")

    # A record without an id belongs to the customer whose number it bears.
    nameless = F.when(F.col("cst_id").isNull(), F.col("cst_key"))
    changed = {
        "crm_cust_info": without(customers.join(ids, customers["cst_id"] == F.col("_id"), "left_anti"), nameless),
        "erp_cust_az12": without(rows["erp_cust_az12"], strip_key_prefix("cid")),
        "erp_loc_a101": without(rows["erp_loc_a101"], strip_key_separator("cid")),
        "crm_sales_details": sales.join(ids, sales["sls_cust_id"] == F.col("_id"), "left")
        .withColumn("sls_cust_id", F.when(F.col("_id").isNull(), F.col("sls_cust_id"))).drop("_id"),
    }
    anonymised = sales.join(ids, sales["sls_cust_id"] == F.col("_id"), "left_semi").count()
    before = {name: rows[name].count() for name in changed}
    result: RefreshResult = run_refresh(spark, rows | changed, warehouse, as_of)
    after = {s["table_name"]: s["rows_read"] for s in result.bronze_stats}
    report = spark.createDataFrame(
        [(name, before[name], before[name] - after[name], anonymised if name == "crm_sales_details" else 0)
         for name in sorted(changed)], ERASED_SCHEMA)
    return report, earlier


# --- lasting customer keys --------------------------------------------------------------

CUSTOMER_KEYS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("customer_key", T.LongType()),
    T.StructField("first_delivery", T.IntegerType())])
KEYED_SALES_SCHEMA = T.StructType(
    [T.StructField("customer_key", T.LongType())] + RAW_SCHEMAS["crm_sales_details"].fields)


def customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The stored keys: every customer ever delivered keeps its own."""
    return read_snapshot(spark, f"{folder}/customer_keys", CUSTOMER_KEYS_SCHEMA)


def keyed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales lines of the last delivery with their customers' keys."""
    return read_snapshot(spark, f"{folder}/sales", KEYED_SALES_SCHEMA)


def deliver_sales(spark: SparkSession, folder: str, customers: DataFrame, sales: DataFrame) -> None:
    """Take in a delivery of customers and sales lines without renumbering.

    Customers with a key keep it, also if they are missing from this delivery. New
    ones get the numbers after the highest ever given, by ascending id. Keys are
    stored before the sales lines that use them, so a delivery that was stopped can
    be repeated; repeating a whole one gives no new numbers."""
    known = customer_keys(spark, folder)
    new = customers.select(F.col("cst_id").alias("customer_id")).where("customer_id is not null").distinct() \
        .join(known, "customer_id", "left_anti")
    numbered = assign_surrogate_key(new, [F.col("customer_id")], "number")
    if not numbered.isEmpty():
        last = known.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
        delivery = len(snapshot_versions(spark, f"{folder}/sales")) + 1
        write_snapshot(spark, f"{folder}/customer_keys", known.unionByName(numbered.select(
            "customer_id", (F.col("number") + last).alias("customer_key"),
            F.lit(delivery).alias("first_delivery"))))
    keys = customer_keys(spark, folder).select(F.col("customer_id").alias("_id"), "customer_key")
    write_snapshot(spark, f"{folder}/sales", sales.join(
        key_table(keys, KEY_LOOKUP_ROW_LIMIT), F.col("sls_cust_id") == F.col("_id"), "left")
        .select(*KEYED_SALES_SCHEMA.fieldNames()))


def sales_lines_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored customer key with the number of its sales lines in the last delivery."""
    lines = keyed_sales(spark, folder).where("customer_key is not null").groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("sales_lines"))
    return customer_keys(spark, folder).join(lines, "customer_key", "left").select(
        "customer_id", "customer_key", "first_delivery", F.coalesce("sales_lines", F.lit(0)).alias("sales_lines"))


# --- published reports --------------------------------------------------------------------

_REVENUE = "cast(coalesce(sum(f.sales_amount), 0) as bigint)"
REPORT_VIEWS = {
    "customer_order_summary": f"""
        select customer_key, min(order_date) as first_order_date, max(order_date) as last_order_date,
               count(distinct order_number) as orders, count(*) as lines, {_REVENUE} as revenue,
               cast({_REVENUE} as double) / count(distinct order_number) as avg_order_value
        from gold.fact_sales f where customer_key is not null group by customer_key""",
    "revenue_by_category": f"""
        select category, count(*) as lines, cast(coalesce(sum(f.quantity), 0) as bigint) as units,
               {_REVENUE} as revenue
        from gold.fact_sales f left join gold.dim_products p on p.product_key = f.product_key group by category""",
    # Revenue is summed per customer before the country is looked up, so that few rows are
    # shuffled. Orders can't be summed so, as one may name several customers; they are counted
    # apart, which a reader who doesn't ask for them is spared. A struct matches no country to itself.
    "revenue_by_country": f"""
        with bought as (select customer_key, {_REVENUE} as revenue from gold.fact_sales f group by customer_key),
             earned as (select country, count(b.customer_key) as customers, cast(sum(revenue) as bigint) as revenue
                        from bought b left join gold.dim_customers c on c.customer_key = b.customer_key
                        group by country),
             placed as (select struct(country) as place, count(distinct order_number) as orders
                        from gold.fact_sales f left join gold.dim_customers c on c.customer_key = f.customer_key
                        group by 1)
        select country, customers, orders, revenue from earned left join placed on place = struct(country)""",
    "revenue_by_month": f"""
        select cast(date_trunc('month', order_date) as date) as order_month, count(distinct order_number) as orders,
               count(*) as lines, {_REVENUE} as revenue
        from gold.fact_sales f group by 1""",
    "top_products_per_category": f"""
        with sold as (select product_key, {_REVENUE} as revenue from gold.fact_sales f
                      where product_key is not null group by product_key),
             ranked as (select category, sold.product_key, product_number, revenue, row_number() over (
                            partition by category order by revenue desc, sold.product_key) as place
                        from sold left join gold.dim_products p on p.product_key = sold.product_key)
        select category, place as rank, product_key, product_number, revenue from ranked where place <= 5""",
}


def publish_reports(spark: SparkSession) -> None:
    """Publish the main reports as views next to the star schema. A view reads the
    tables that the gold names stand for when it is read, so it follows every later
    refresh, and a failed one leaves it as it was."""
    for name, query in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS {query}")


def published_report_totals(spark: SparkSession) -> DataFrame:
    """Every published report, read by name, with its rows and its revenue."""
    return spark.sql(" union all ".join(
        f"select '{name}' as report_name, count(*) as row_count, coalesce(sum(revenue), 0) as revenue from gold.{name}"
        for name in REPORT_VIEWS))
