"""Incremental maintenance of cleansed tables and of the partitioned fact.

Plain Parquet has no MERGE, so a merge writes a new snapshot of the table
into a numbered folder (``v=000001``) and never rewrites an older one; a
manifest records each committed snapshot and readers take the newest. The merge itself is one shuffle:
current rows and the incoming batch are unioned and ranked per key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions import (
    category_of_product_key,
    decode_product_line,
    fold_key,
    product_number_of_key,
)
from meridian.functions.dates import month_start
from meridian.operators.dedup import dedup_latest
from meridian.operators.history import next_in_group
from meridian.plans.silver import (
    CUSTOMER_COLUMNS,
    cleanse_customer_fields,
    customer_recency,
    product_version_order,
)
from meridian.sources.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, SILVER_SCHEMAS
from meridian.sources.store import next_number, read_records

_SNAPSHOT = "v"


_MANIFEST = "manifest"
_MANIFEST_SCHEMA = T.StructType([T.StructField("version", T.IntegerType()),
                                 T.StructField("committed_at", T.TimestampNTZType())])


def snapshot_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed snapshot numbers of a table folder.

    A snapshot counts once its manifest record exists; the record is written
    only after the snapshot's own write committed, so an interrupted merge
    leaves an ignored, unlisted folder.
    """
    manifest = read_records(spark, f"{table_dir}/{_MANIFEST}", _MANIFEST_SCHEMA)
    return sorted(r.version for r in manifest.select("version").distinct().collect())


def read_snapshot(spark: SparkSession, table_dir: str, schema: T.StructType,
                  version: int | None = None) -> DataFrame:
    """The newest (or the given) committed snapshot; empty when there is none."""
    versions = snapshot_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    v = versions[-1] if version is None else version
    return spark.read.schema(schema).parquet(f"{table_dir}/{_SNAPSHOT}={v:06d}")


def write_snapshot(spark: SparkSession, table_dir: str, df: DataFrame) -> int:
    versions = snapshot_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    df.write.mode("error").parquet(f"{table_dir}/{_SNAPSHOT}={nxt:06d}")
    record = spark.range(1).select(F.lit(nxt).cast("int").alias("version"),
                                   F.localtimestamp().alias("committed_at"))
    record.write.mode("error").parquet(f"{table_dir}/{_MANIFEST}/{nxt:06d}")
    return nxt


# --- customers ------------------------------------------------------------------

CUSTOMER_SCHEMA = SILVER_SCHEMAS["crm_cust_info"]
# Snapshots keep each id's winning record as extracted (raw), so later batches
# are ranked against raw values exactly as silver_customers ranks them.
CUSTOMER_STORE_SCHEMA = T.StructType(
    RAW_SCHEMAS["crm_cust_info"].fields + [CUSTOMER_SCHEMA["dwh_create_date"]])


def merge_customers(spark: SparkSession, table_dir: str, batch: DataFrame,
                    changed_at: datetime | None = None) -> DataFrame:
    """Merge a raw customer extract into the cleansed customer table.

    New ids are inserted; an existing id is replaced only when the incoming
    record ranks first under the silver order (latest date, NULLs last, then
    the tie-break). On a tie with an identical record the stored row stays,
    so re-applying a batch changes nothing. Returns the table after the merge.
    """
    stamp = F.lit(changed_at or datetime.now()).cast("timestamp_ntz")
    current = read_snapshot(spark, table_dir, CUSTOMER_STORE_SCHEMA) \
        .withColumn("_stored", F.lit(1))
    incoming = batch.where(F.col("cst_id").isNotNull()).select(
        *CUSTOMER_COLUMNS, stamp.alias("dwh_create_date"), F.lit(0).alias("_stored"))
    order = customer_recency() + [F.col("_stored").desc()]
    merged = dedup_latest(current.unionByName(incoming), ["cst_id"], order)
    write_snapshot(spark, table_dir, merged.select(*CUSTOMER_STORE_SCHEMA.fieldNames()))
    return current_customers(spark, table_dir)


def current_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleansed customer table as of the newest snapshot."""
    stored = read_snapshot(spark, table_dir, CUSTOMER_STORE_SCHEMA)
    return cleanse_customer_fields(stored, "dwh_create_date")


# --- product versions ---------------------------------------------------------------

PRODUCT_HISTORY_SCHEMA = T.StructType(
    SILVER_SCHEMAS["crm_prd_info"].fields + [T.StructField("source_key", T.StringType())])


def merge_product_versions(spark: SparkSession, table_dir: str, batch: DataFrame,
                           loaded_at: datetime | None = None) -> DataFrame:
    """Merge raw product versions into the stored history and re-derive end
    dates: each version ends the day before the next version of the same raw
    key starts; the last one is open.

    Versions are replaced by id, so re-applying a batch adds nothing and the
    order in which batches arrive does not change the result.
    """
    stamp = F.lit(loaded_at or datetime.now()).cast("timestamp_ntz")
    current = read_snapshot(spark, table_dir, PRODUCT_HISTORY_SCHEMA)
    incoming = batch.select(
        "prd_id", category_of_product_key("prd_key").alias("cat_id"),
        product_number_of_key("prd_key").alias("prd_key"), "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        "prd_start_dt", F.lit(None).cast("date").alias("prd_end_dt"),
        stamp.alias("dwh_create_date"), F.col("prd_key").alias("source_key"))
    kept = current.join(incoming.select("prd_id").distinct(), "prd_id", "left_anti")
    rows = kept.unionByName(incoming)
    history = next_in_group(rows.drop("prd_end_dt"), fold_key("source_key"),
                            product_version_order(), "prd_start_dt", "_next_start") \
        .withColumn("prd_end_dt", F.date_sub("_next_start", 1))
    write_snapshot(spark, table_dir, history.select(*PRODUCT_HISTORY_SCHEMA.fieldNames()))
    return read_snapshot(spark, table_dir, PRODUCT_HISTORY_SCHEMA).drop("source_key")


# --- fact by month ------------------------------------------------------------------

_FACT_SCHEMA = T.StructType(GOLD_SCHEMAS["fact_sales"].fields + [
    T.StructField("order_month", T.DateType()), T.StructField("load_id", T.StringType())])
_LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("every_month", T.BooleanType()),
    T.StructField("order_month", T.DateType())])


def write_fact_by_month(fact: DataFrame, folder: str, months: list | None = None,
                        load_id: str | None = None) -> str:
    """Load fact rows into ``folder``, partitioned by order month and load.

    With ``months`` (first days of months, or None for lines without a date)
    only those are replaced, all months otherwise. The list of months that a
    load replaces is written last: an interrupted load changes nothing, and a
    month that has no rows any more is gone for readers (``read_fact_by_month``).
    """
    spark = fact.sparkSession
    load = load_id or next_number(read_records(spark, f"{folder}/loads", _LOADS_SCHEMA), "load_id")
    rows = fact.withColumn("order_month", month_start("order_date"))
    if months is not None:
        wanted = F.lit(False)
        for month in months:
            wanted = wanted | F.col("order_month").eqNullSafe(F.lit(month))
        rows = rows.where(wanted)
    (rows.withColumn("load_id", F.lit(load)).write.mode("append")
         .partitionBy("order_month", "load_id").parquet(f"{folder}/rows"))
    replaced = F.array(*[F.lit(m).cast("date") for m in ([None] if months is None else months)])
    spark.range(1).select(
        F.lit(load).alias("load_id"), F.lit(months is None).alias("every_month"),
        F.explode(replaced).alias("order_month")).coalesce(1) \
        .write.mode("error").parquet(f"{folder}/loads/{load}")
    return load


def read_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of every month: those of the last load that replaced it."""
    rows = spark.read.schema(_FACT_SCHEMA).parquet(f"{folder}/rows")
    loads = read_records(spark, f"{folder}/loads", _LOADS_SCHEMA)
    replaced = loads.select(F.col("load_id").alias("_l"), "every_month",
                            F.col("order_month").alias("_r"))
    months = rows.select(F.col("order_month").alias("_m")).distinct()
    current = months.join(F.broadcast(replaced),
                          F.col("every_month") | F.col("_m").eqNullSafe(F.col("_r"))) \
        .groupBy("_m").agg(F.max("_l").alias("_l"))
    return rows.join(F.broadcast(current), rows["order_month"].eqNullSafe(F.col("_m"))
                     & (rows["load_id"] == F.col("_l"))).drop("_m", "_l", "load_id")


def month_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per month partition read back from ``folder``."""
    df = read_fact_by_month(spark, folder)
    return df.groupBy(F.col("order_month").cast("date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("sales_amount").cast("long")).alias("sales_amount"))


def fact_sales_by_month(spark: SparkSession, root: str, folder: str | None = None,
                        as_of=None) -> DataFrame:
    """Write the sales fact built from ``root`` as a month-partitioned folder
    and read back one row per month partition."""
    from meridian.plans.model import Warehouse
    from meridian.settings import DEFAULT_AS_OF, scratch_path

    target = folder or scratch_path(spark, "fact-by-month")
    write_fact_by_month(Warehouse.from_root(spark, root, as_of or DEFAULT_AS_OF).fact_sales, target)
    return month_partition_summary(spark, target)


# Reference SQL (DuckDB dialect) over the raw tables, for the tests.
def _fact_by_month_sql() -> str:
    from meridian.plans.gold import STAR_SCHEMA_SQL
    return STAR_SCHEMA_SQL + """
select cast(date_trunc('month', order_date) as date) as order_month, count(*) as row_count,
       sum(sales_amount)::bigint as sales_amount
from fact_sales group by 1
"""


FACT_SALES_BY_MONTH_SQL = _fact_by_month_sql()
