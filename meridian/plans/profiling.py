"""Profiles, sketches and samples.

Exact profiles count distinct values per column in one scan per table (Spark
expands the rows once per distinct aggregate). The approximate variants use
HyperLogLog sketches and the Greenwald-Khanna quantile
summary (``percentile_approx``): fixed-size sketches merged map-side, so their
cost is one scan and a tiny shuffle whatever the data size. Profiles take
``hll_sketch_agg``, which costs about a fifth of ``approx_count_distinct`` where
one aggregate holds a sketch for every column of a table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.dates import month_start
from meridian.plans.model import Warehouse
from meridian.plans.revenue import _sum0, with_product
from meridian.settings import DEFAULT_AS_OF, TEXT_LIMIT
from meridian.sources.raw import read_raw_tables
from meridian.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES

# Relative standard deviation of the distinct-count sketches: 0.02 keeps a
# 5% error bound at three standard errors while the sketch (4096 registers)
# stays on the fast aggregation path; 0.01 quadruples its size.
SKETCH_RSD = 0.02
# Binary logarithm of the registers of a profile's sketches: 8192 give a
# relative standard error of 1.2 %.
PROFILE_SKETCH_BITS = 13
# Quantile sketch accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def _profile_table(name: str, df: DataFrame, exact: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"_n{i}"))
        if exact:
            aggs.append(F.count_distinct(c).alias(f"_d{i}"))
        else:
            # Hashes, since the sketch takes neither dates nor empty strings.
            hashed = F.when(c.isNotNull(), F.xxhash64(c))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, PROFILE_SKETCH_BITS)).alias(f"_d{i}"))
        if exact and isinstance(f.dataType, T.StringType):
            length = F.char_length(c)
            aggs += [F.min(length).alias(f"_min{i}"), F.max(length).alias(f"_max{i}"),
                     F.count_if(length > TEXT_LIMIT).alias(f"_over{i}")]
    one_row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        text = isinstance(f.dataType, T.StringType)
        cols = [F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"_n{i}")).alias("nulls")]
        if exact:
            cols += [F.col(f"_d{i}").alias("distinct_values"),
                     (F.col(f"_min{i}") if text else F.lit(None)).cast("int").alias("min_length"),
                     (F.col(f"_max{i}") if text else F.lit(None)).cast("int").alias("max_length"),
                     (F.col(f"_over{i}") if text else F.lit(0)).cast("long").alias("over_limit")]
        else:
            cols.append(F.col(f"_d{i}").cast("double").alias("approx_distinct"))
        entries.append(F.struct(*cols))
    # One aggregate per table, unpivoted to one row per column.
    return one_row.select(F.inline(F.array(*entries)))


def profile(tables: dict[str, DataFrame], exact: bool = True) -> DataFrame:
    parts = [_profile_table(name, df, exact) for name, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, exact distinct values and text lengths of every raw column."""
    return profile(read_raw_tables(spark, root).by_name(), exact=True)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact NULL counts and sketched distinct counts of every raw column."""
    return profile(read_raw_tables(spark, root).by_name(), exact=False)


def distinct_customers_by_month(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return rows.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", SKETCH_RSD).cast("double").alias("approx_customers"))


def approx_distinct_customers_by_month(spark: SparkSession, root: str,
                                       as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Buying customers per order month estimated with a HyperLogLog++ sketch."""
    return distinct_customers_by_month(Warehouse.from_root(spark, root, as_of).fact_sales)


def order_value_quantiles(fact: DataFrame) -> DataFrame:
    orders = fact.groupBy("order_number").agg(
        _sum0("sales_amount").alias("_value"), F.min("order_date").alias("_first"))
    dated = orders.where(F.col("_first").isNotNull())
    q = F.percentile_approx("_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_year = dated.groupBy(F.year("_first").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per_year.select(F.col("order_year").cast("int"), "orders",
                           *[F.col("_q")[i].cast("double").alias(n)
                             for i, n in enumerate(("p50", "p90", "p99"))])


def approx_order_value_quantiles(spark: SparkSession, root: str,
                                 as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per order year."""
    return order_value_quantiles(Warehouse.from_root(spark, root, as_of).fact_sales)


def heavy_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the lines with a product.

    Counting per product is one scan with map-side combining; the total is
    a scalar subquery over those per-product counts, not a second scan.
    """
    counts = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("_lines"))
    total = counts.agg(F.sum("_lines")).scalar()
    return counts.where(F.col("_lines") >= F.lit(share) * total).select(
        "product_key", F.col("_lines").cast("double").alias("est_lines"))


def approx_heavy_products(spark: SparkSession, root: str,
                          as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Products appearing on at least one percent of sales lines."""
    return heavy_products(Warehouse.from_root(spark, root, as_of).fact_sales)


FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "ship_date",
                "due_date", "sales_amount", "quantity", "price"]


def sample_by_category(fact: DataFrame, products: DataFrame, fraction: float,
                       seed: int) -> DataFrame:
    """Keep each fact row independently with probability ``fraction``.

    The draw is a hash of the row's values, its line tag (``_line``, made of
    the line's file and place in it, so copies differ) and the seed: the same
    seed selects the same rows however the files are split among tasks.
    """
    rows = with_product(fact, products, "category")
    bits = F.xxhash64("_line", *FACT_COLUMNS, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits / F.lit(float(1 << 53))
    return rows.where(u < F.lit(fraction)).select("category", *FACT_COLUMNS)


def sample_sales_by_category(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                             fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible one-percent sample of sales lines from every category."""
    from meridian.plans import gold

    w = Warehouse.from_root(spark, root, as_of)
    tagged = w.sales.withColumn("_line", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
    fact = gold.fact_sales(tagged, w.dim_products, w.dim_customers, keep=("_line",))
    return sample_by_category(fact, w.dim_products, fraction, seed)



# Reference SQL (DuckDB dialect) over the raw tables, for the tests.

COLUMN_PROFILE_SQL = " union all ".join(
    f"select '{name}' as table_name, '{f.name}' as column_name, count(*) as \"rows\", "
    f"count(*) - count({f.name}) as nulls, count(distinct {f.name}) as distinct_values, "
    + (f"cast(min(length({f.name})) as integer) as min_length, "
       f"cast(max(length({f.name})) as integer) as max_length, "
       f"count(*) filter (where length({f.name}) > {TEXT_LIMIT}) as over_limit"
       if isinstance(f.dataType, T.StringType) else
       "cast(null as integer) as min_length, cast(null as integer) as max_length, "
       "cast(0 as bigint) as over_limit")
    + f" from {name}"
    for name in SOURCE_TABLES for f in RAW_SCHEMAS[name].fields)
