"""Revenue reports over the sales fact.

Every report aggregates with Spark's two-phase hash aggregation (partial
sums per map task, then a merge per group), so hot groups such as one very
popular product are combined before the shuffle. Joins to a dimension read
only the columns the report needs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import completed_years, month_start
from meridian.plans.gold import STAR_SCHEMA_SQL as _STAR
from meridian.operators.joins import KEY_LOOKUP_ROW_LIMIT, lookup
from meridian.plans.model import Warehouse
from meridian.settings import DEFAULT_AS_OF


def _sum0(c: str) -> F.Column:
    """Sum as bigint with NULLs counted as 0 (0 for an empty group)."""
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def with_product(fact: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Fact rows with the named dim_products columns (NULL when unmatched);
    the dimension projection is broadcast when its size is proven small."""
    p = products.select(F.col("product_key").alias("_pk"), *columns)
    return lookup(fact, p, "product_key", "_pk", fold_text=False, small_right=True,
                  max_rows=KEY_LOOKUP_ROW_LIMIT).drop("_pk")


def with_customer(fact: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Fact rows with the named dim_customers columns (NULL when unmatched);
    the dimension projection is broadcast when its size is proven small."""
    c = customers.select(F.col("customer_key").alias("_ck"), *columns)
    return lookup(fact, c, "customer_key", "_ck", fold_text=False, small_right=True,
                  max_rows=KEY_LOOKUP_ROW_LIMIT).drop("_ck")


def category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    rows = with_product(fact, products, "category")
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), _sum0("quantity").alias("units"),
        _sum0("sales_amount").alias("revenue"))


def revenue_by_category(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, units and lines per product category over the whole fact."""
    w = Warehouse.from_root(spark, root, as_of)
    return category_revenue(w.fact_sales, w.dim_products)


def country_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    rows = with_customer(fact, customers, "country")
    return rows.groupBy("country").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        _sum0("sales_amount").alias("revenue"))


def revenue_by_country(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, buying customers and orders per customer country."""
    w = Warehouse.from_root(spark, root, as_of)
    return country_revenue(w.fact_sales, w.dim_customers)


def month_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _sum0("sales_amount").alias("revenue"))


def revenue_by_month(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Orders, lines and revenue per calendar month of the order date."""
    return month_revenue(Warehouse.from_root(spark, root, as_of).fact_sales)


def category_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    rows = with_product(fact, products, "category", "subcategory")
    rolled = rows.rollup("category", "subcategory").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("lines"),
        _sum0("sales_amount").alias("revenue"))
    # grouping_id: 0 detail, 1 subcategory rolled up, 3 both rolled up.
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("category", "subcategory", level.cast("int").alias("level"),
                         "lines", "revenue")


def revenue_rollup_category(spark: SparkSession, root: str,
                            as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue by category and subcategory with category subtotals and a grand total."""
    w = Warehouse.from_root(spark, root, as_of)
    return category_rollup(w.fact_sales, w.dim_products)


PRODUCT_LINE_COLUMNS = {"Mountain": "mountain", "Road": "road", "Touring": "touring",
                        "Other Sales": "other_sales", "N/A": "not_available"}


def year_line_pivot(fact: DataFrame, products: DataFrame) -> DataFrame:
    rows = with_product(fact, products, "product_line").select(
        F.year("order_date").alias("order_year"),
        F.when(F.col("product_key").isNull(), F.lit("no_product"))
         .otherwise(F.col("product_line")).alias("_line"),
        "sales_amount")
    labels = list(PRODUCT_LINE_COLUMNS) + ["no_product"]
    pivoted = rows.groupBy("order_year").pivot("_line", labels).agg(_sum0("sales_amount"))
    names = {**PRODUCT_LINE_COLUMNS, "no_product": "no_product"}
    return pivoted.select(
        F.col("order_year").cast("int").alias("order_year"),
        *[F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("long").alias(names[label])
          for label in labels])


def revenue_pivot_year_line(spark: SparkSession, root: str,
                            as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per order year with revenue spread across product lines as columns."""
    w = Warehouse.from_root(spark, root, as_of)
    return year_line_pivot(w.fact_sales, w.dim_products)


def top_products(fact: DataFrame, products: DataFrame, per_category: int = 5) -> DataFrame:
    by_product = (fact.where(F.col("product_key").isNotNull())
                      .groupBy("product_key").agg(_sum0("sales_amount").alias("revenue")))
    named = by_product.join(
        products.select("product_key", "category", "product_number"), "product_key", "left")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(
        F.col("revenue").desc(), F.col("product_key").asc()))
    return (named.withColumn("rank", rank).where(F.col("rank") <= per_category)
                 .select("category", F.col("rank").cast("int"), "product_key",
                         "product_number", "revenue"))


def top_products_per_category(spark: SparkSession, root: str,
                              as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The five best-selling products by revenue within each category."""
    w = Warehouse.from_root(spark, root, as_of)
    return top_products(w.fact_sales, w.dim_products)


def category_year_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    yearly = (with_product(fact.where(F.col("order_date").isNotNull()), products, "category")
              .groupBy("category", F.year("order_date").alias("order_year"))
              .agg(_sum0("sales_amount").alias("revenue")))
    prior = yearly.select(F.col("category").alias("_c"),
                          (F.col("order_year") + 1).alias("_y"),
                          F.col("revenue").alias("prior_revenue"))
    joined = yearly.join(prior, yearly["category"].eqNullSafe(prior["_c"])
                         & (yearly["order_year"] == prior["_y"]), "left")
    growth = F.when(F.col("prior_revenue").isNull() | (F.col("prior_revenue") == 0), F.lit(None)) \
        .otherwise(F.col("revenue") / F.col("prior_revenue") - 1)
    return joined.select("category", F.col("order_year").cast("int"), "revenue",
                         "prior_revenue", growth.cast("double").alias("growth"))


def yoy_growth_by_category(spark: SparkSession, root: str,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Yearly revenue per category with the previous year's revenue and the growth."""
    w = Warehouse.from_root(spark, root, as_of)
    return category_year_growth(w.fact_sales, w.dim_products)


def running_monthly(fact: DataFrame) -> DataFrame:
    monthly = (fact.where(F.col("order_date").isNotNull())
                   .groupBy(month_start("order_date").alias("order_month"))
                   .agg(_sum0("sales_amount").alias("revenue")))
    # One row per month: the running windows see at most a few hundred rows.
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy(F.year("order_month")).orderBy("order_month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("order_month", "revenue",
                          F.sum("revenue").over(upto).cast("long").alias("cumulative_revenue"),
                          F.sum("revenue").over(ytd).cast("long").alias("ytd_revenue"))


def running_revenue_by_month(spark: SparkSession, root: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue with the running total and the year-to-date total."""
    return running_monthly(Warehouse.from_root(spark, root, as_of).fact_sales)


def category_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    rows = with_product(fact, products, "category", "cost")
    cogs = F.coalesce(F.col("quantity").cast("long") * F.col("cost").cast("long"), F.lit(0))
    agg = rows.groupBy("category").agg(
        _sum0("sales_amount").alias("revenue"),
        F.coalesce(F.sum(cogs), F.lit(0)).cast("long").alias("cost_of_goods"))
    margin = F.col("revenue") - F.col("cost_of_goods")
    return agg.select("category", "revenue", "cost_of_goods", margin.alias("margin"),
                      F.when(F.col("revenue") != 0, margin / F.col("revenue"))
                       .cast("double").alias("margin_pct"))


def gross_margin_by_category(spark: SparkSession, root: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, cost of goods and gross margin per category at current product cost."""
    w = Warehouse.from_root(spark, root, as_of)
    return category_margin(w.fact_sales, w.dim_products)



def seasonality(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and calendar month, indexed to the category's
    average month (1.0 = an average month)."""
    rows = with_product(fact.where(F.col("order_date").isNotNull()), products, "category")
    per_month = rows.groupBy("category", F.month("order_date").alias("calendar_month")).agg(
        _sum0("sales_amount").alias("revenue"))
    totals = per_month.groupBy(F.col("category").alias("_c")).agg(
        F.sum("revenue").alias("_total"))
    joined = per_month.join(totals, per_month["category"].eqNullSafe(totals["_c"]))
    index = F.when(F.col("_total") != 0, F.col("revenue") * 12 / F.col("_total"))
    return joined.select("category", F.col("calendar_month").cast("int"), "revenue",
                         index.cast("double").alias("seasonal_index"))


def category_seasonality(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue index per category relative to its average month."""
    w = Warehouse.from_root(spark, root, as_of)
    return seasonality(w.fact_sales, w.dim_products)


def gender_age_revenue(fact: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    age = completed_years("birthday", as_of)
    band = F.when(age.isNull(), "unknown").when(age < 25, "<25")
    for low in (25, 35, 45, 55):
        band = band.when(age < low + 10, f"{low}-{low + 9}")
    rows = with_customer(fact, customers, "gender", "birthday")
    return rows.groupBy("gender", band.otherwise("65+").alias("age_band")).agg(
        F.count_distinct("customer_key").alias("customers"), _sum0("sales_amount").alias("revenue"))


def revenue_by_gender_age_band(spark: SparkSession, root: str,
                               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue and buying customers by gender and age band at ``as_of``."""
    w = Warehouse.from_root(spark, root, as_of)
    return gender_age_revenue(w.fact_sales, w.dim_customers, as_of)



# Reference SQL (DuckDB dialect) over the raw tables, for the tests.

_FACT_PRODUCT = "fact_sales f left join dim_products p on p.product_key = f.product_key"

REVENUE_BY_CATEGORY_SQL = _STAR + f"""
select p.category, count(*) as lines, coalesce(sum(f.quantity), 0)::bigint as units,
       coalesce(sum(f.sales_amount), 0)::bigint as revenue
from {_FACT_PRODUCT} group by p.category
"""

REVENUE_BY_COUNTRY_SQL = _STAR + """
select c.country, count(distinct f.customer_key) as customers,
       count(distinct f.order_number) as orders, coalesce(sum(f.sales_amount), 0)::bigint as revenue
from fact_sales f left join dim_customers c on c.customer_key = f.customer_key
group by c.country
"""

REVENUE_BY_GENDER_AGE_BAND_SQL = _STAR + f"""
, aged as (select c.gender, f.customer_key, f.sales_amount,
                  datesub('year', c.birthday, date '{DEFAULT_AS_OF}') as age
           from fact_sales f left join dim_customers c on c.customer_key = f.customer_key)
select gender,
       case when age is null then 'unknown' when age < 25 then '<25' when age < 35 then '25-34'
            when age < 45 then '35-44' when age < 55 then '45-54' when age < 65 then '55-64'
            else '65+' end as age_band,
       count(distinct customer_key) as customers, coalesce(sum(sales_amount), 0)::bigint as revenue
from aged group by 1, 2
"""

REVENUE_BY_MONTH_SQL = _STAR + """
select cast(date_trunc('month', order_date) as date) as order_month,
       count(distinct order_number) as orders, count(*) as lines,
       coalesce(sum(sales_amount), 0)::bigint as revenue
from fact_sales group by 1
"""

REVENUE_ROLLUP_CATEGORY_SQL = _STAR + f"""
select p.category, p.subcategory,
       cast(case grouping(p.category, p.subcategory) when 0 then 0 when 1 then 1 else 2 end
            as integer) as level,
       count(*) as lines, coalesce(sum(f.sales_amount), 0)::bigint as revenue
from {_FACT_PRODUCT} group by rollup (p.category, p.subcategory)
"""


def _line_sum(label: str) -> str:
    return (f"coalesce(sum(case when f.product_key is not null and p.product_line = '{label}' "
            f"then f.sales_amount end), 0)::bigint")


REVENUE_PIVOT_YEAR_LINE_SQL = _STAR + f"""
select cast(year(f.order_date) as integer) as order_year,
       {_line_sum('Mountain')} as mountain, {_line_sum('Road')} as road,
       {_line_sum('Touring')} as touring, {_line_sum('Other Sales')} as other_sales,
       {_line_sum('N/A')} as not_available,
       coalesce(sum(case when f.product_key is null then f.sales_amount end), 0)::bigint
         as no_product
from {_FACT_PRODUCT} group by 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _STAR + """
, per_product as (
  select product_key, coalesce(sum(sales_amount), 0)::bigint as revenue
  from fact_sales where product_key is not null group by product_key),
ranked as (
  select p.category, r.product_key, p.product_number, r.revenue,
         row_number() over (partition by p.category
                            order by r.revenue desc, r.product_key asc) as rk
  from per_product r left join dim_products p on p.product_key = r.product_key)
select category, cast(rk as integer) as rank, product_key, product_number, revenue
from ranked where rk <= 5
"""

YOY_GROWTH_BY_CATEGORY_SQL = _STAR + f"""
, yearly as (
  select p.category, cast(year(f.order_date) as integer) as order_year,
         coalesce(sum(f.sales_amount), 0)::bigint as revenue
  from {_FACT_PRODUCT} where f.order_date is not null group by 1, 2)
select a.category, a.order_year, a.revenue, b.revenue as prior_revenue,
       cast(case when b.revenue is null or b.revenue = 0 then null
                 else a.revenue / b.revenue - 1 end as double) as growth
from yearly a left join yearly b
  on a.category is not distinct from b.category and b.order_year = a.order_year - 1
"""

RUNNING_REVENUE_BY_MONTH_SQL = _STAR + """
, monthly as (
  select cast(date_trunc('month', order_date) as date) as order_month,
         coalesce(sum(sales_amount), 0)::bigint as revenue
  from fact_sales where order_date is not null group by 1)
select order_month, revenue,
       sum(revenue) over (order by order_month
                          rows between unbounded preceding and current row)::bigint
         as cumulative_revenue,
       sum(revenue) over (partition by year(order_month) order by order_month
                          rows between unbounded preceding and current row)::bigint
         as ytd_revenue
from monthly
"""

GROSS_MARGIN_BY_CATEGORY_SQL = _STAR + f"""
, margin as (
  select p.category, coalesce(sum(f.sales_amount), 0)::bigint as revenue,
         coalesce(sum(coalesce(cast(f.quantity as bigint) * p.cost, 0)), 0)::bigint
           as cost_of_goods
  from {_FACT_PRODUCT} group by p.category)
select category, revenue, cost_of_goods, revenue - cost_of_goods as margin,
       cast(case when revenue <> 0 then (revenue - cost_of_goods) / revenue end as double)
         as margin_pct
from margin
"""

CATEGORY_SEASONALITY_SQL = _STAR + f"""
, per_month as (
  select p.category, cast(month(f.order_date) as integer) as calendar_month,
         coalesce(sum(f.sales_amount), 0)::bigint as revenue
  from {_FACT_PRODUCT} where f.order_date is not null group by 1, 2),
totals as (select category, sum(revenue) as total from per_month group by 1)
select m.category, m.calendar_month, m.revenue,
       cast(case when t.total <> 0 then m.revenue * 12 / t.total end as double) as seasonal_index
from per_month m join totals t on m.category is not distinct from t.category
"""
