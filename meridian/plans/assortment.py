"""Reports that help to decide on products: keying errors, stock classes, prices.

Sales are reduced to one row per product, or per product and day, before any
join, so a product on a tenth of all lines is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import fold_key, product_number_of_key
from meridian.operators.history import next_in_group
from meridian.operators.keys import running_sum
from meridian.plans.revenue import _sum0
from meridian.plans.silver import SILVER_SALES_SQL, cleansed_sales
from meridian.sources.raw import read_source


OUTLIER_FACTOR = 100


def usual_quantities(lines: DataFrame, product: Column, quantity: str) -> DataFrame:
    """(_product, usual_quantity): each product's lower median quantity over
    lines with a quantity above 0."""
    return lines.where(product.isNotNull() & (F.col(quantity) > 0)) \
        .groupBy(product.alias("_product")) \
        .agg(F.expr(f"percentile_disc(0.5) within group (order by {quantity})").cast("int")
             .alias("usual_quantity"))


def outlier_lines(sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Lines with at least ``factor`` (1 or more) times the product's usual
    quantity."""
    usual = usual_quantities(sales, fold_key("sls_prd_key"), "sls_quantity")
    # Usual quantities are 1 or more, so smaller lines can't be outliers.
    large = sales.where(F.col("sls_quantity") >= factor) \
        .withColumn("_product", fold_key("sls_prd_key"))
    return large.join(usual, "_product") \
        .where(F.col("sls_quantity") >= factor * F.col("usual_quantity").cast("long")) \
        .select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_quantity",
                "usual_quantity", "sls_sales")


def outlier_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose quantity is far above what is usual for the product."""
    return outlier_lines(cleansed_sales(spark, root))


def abc_classes(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Every product number with its revenue, without outlier lines, and class:
    A up to the product that completes 80% of all revenue, B up to 95%, else C."""
    number = fold_key(product_number_of_key("prd_key"))
    numbers = products.select(number.alias("product_number")).dropna().distinct()
    by_product = fold_key("sls_prd_key").alias("product_number")
    sold = sales.groupBy(by_product).agg(_sum0("sls_sales").alias("_sold"))
    mistaken = outlier_lines(sales).groupBy(by_product).agg(_sum0("sls_sales").alias("_mistaken"))
    revenue = F.coalesce("_sold", F.lit(0)) - F.coalesce("_mistaken", F.lit(0))
    valued = numbers.join(sold, "product_number", "left").join(mistaken, "product_number", "left") \
        .select("product_number", revenue.alias("revenue"),
                F.greatest(revenue, F.lit(0)).alias("_ranked"))
    summed = running_sum(valued, [F.col("_ranked").desc(), F.col("product_number")],
                         "_ranked", "_reached", "_total")
    before = F.col("_reached") - F.col("_ranked")
    ranked = F.col("revenue") > 0
    return summed.select(
        "product_number", "revenue",
        F.when(ranked, F.col("_reached") / F.col("_total")).alias("cumulative_share"),
        F.when(ranked & (5 * before < 4 * F.col("_total")), "A")
        .when(ranked & (20 * before < 19 * F.col("_total")), "B").otherwise("C").alias("abc_class"))


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products in classes A, B and C by their share of revenue, to plan the stock."""
    return abc_classes(read_source(spark, root, "crm_prd_info"), cleansed_sales(spark, root))


def price_changes(products: DataFrame, prices: DataFrame, sales: DataFrame) -> DataFrame:
    """Changes of the list price from one product version to the next, with the
    mean unit price charged while each of the two was valid."""
    listed = prices.dropDuplicates(["prd_id"])
    versions = products.where(F.col("prd_key").isNotNull()).distinct() \
        .join(listed, "prd_id", "left").select("prd_id", "prd_key", "prd_start_dt", "list_price")
    key = fold_key("prd_key")
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id")]
    dated = next_in_group(versions, key, order, "prd_start_dt", "until") \
        .withColumn("version", F.struct("prd_id", "prd_key", "prd_start_dt", "until", "list_price"))
    old, new = F.col("list_price"), F.col("next.list_price")
    changes = next_in_group(dated, key, order, "version", "next") \
        .where((old > 0) & (new > 0) & (old != new)) \
        .select("next.prd_id", product_number_of_key("next.prd_key").alias("product_number"),
                F.col("next.prd_start_dt").alias("valid_from"), old.alias("previous_list_price"),
                new.alias("list_price"), (new - old).alias("price_change"),
                F.col("prd_start_dt").alias("_since"), F.col("next.until").alias("_until"))
    daily = sales.groupBy(fold_key("sls_prd_key").alias("_product"), F.col("sls_order_dt").alias("_day")) \
        .agg(F.sum("sls_price").alias("_sum"), F.count("sls_price").alias("_lines"))
    day, start = F.col("_day"), F.col("valid_from")
    open_still = F.coalesce(day < F.col("_until"), F.lit(True))
    charged = changes.join(daily, (fold_key("product_number") == F.col("_product"))
                           & (day >= F.least("_since", "valid_from")) & open_still, "left")
    # A version without a start is valid on no day.
    before, after = (day >= F.col("_since")) & (day < start), day >= start
    result = [c for c in changes.columns if not c.startswith("_")]
    means = [F.try_divide(F.sum(F.when(x, F.col("_sum"))), F.sum(F.when(x, F.col("_lines")))).alias(name)
             for x, name in ((before, "charged_before"), (after, "charged_after"))]
    return charged.groupBy(*result).agg(*means)


def price_changes_by_product(spark: SparkSession, root: str) -> DataFrame:
    """List-price changes next to the unit prices charged before and after."""
    return price_changes(read_source(spark, root, "crm_prd_info"),
                         read_source(spark, root, "crm_price_list"), cleansed_sales(spark, root))


# Reference SQL (DuckDB dialect) for the tests.
_OUTLIERS_SQL = f"""
with sales as (select *, upper(rtrim(sls_prd_key, ' ')) as product from ({SILVER_SALES_SQL})),
usual as (select product, quantile_disc(sls_quantity, 0.5) as usual_quantity
          from sales where sls_quantity > 0 and product is not null group by 1),
judged as (select sales.*, usual_quantity,
                  coalesce(sls_quantity >= 100 * cast(usual_quantity as bigint), false) as mistaken
           from sales left join usual using (product))
"""

OUTLIER_SALES_LINES_SQL = _OUTLIERS_SQL + """
select sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_quantity, usual_quantity, sls_sales
from judged where mistaken
"""

PRODUCT_ABC_CLASSES_SQL = _OUTLIERS_SQL + """
, numbers as (select distinct upper(rtrim(substr(prd_key, 7), ' ')) as product_number
              from crm_prd_info where prd_key is not null),
valued as (select product_number, cast(coalesce(sum(sls_sales), 0) as bigint) as revenue
           from numbers left join judged on product = product_number and not mistaken group by 1),
ranked as (select product_number, sum(revenue) over (order by revenue desc, product_number) as reached,
                  sum(revenue) over () as total
           from valued where revenue > 0)
select product_number, revenue, cast(reached as double) / cast(total as double) as cumulative_share,
       case when 100 * (reached - revenue) < 80 * total then 'A'
            when 100 * (reached - revenue) < 95 * total then 'B' else 'C' end as abc_class
from valued left join ranked using (product_number)
"""

PRICE_CHANGES_BY_PRODUCT_SQL = f"""
with sales as ({SILVER_SALES_SQL}),
versions as (select distinct p.*, l.list_price
             from crm_prd_info p left join crm_price_list l using (prd_id) where prd_key is not null),
chained as (select *, lead(prd_start_dt) over w as until, lag(prd_start_dt) over w as since,
                   lag(list_price) over w as previous_list_price
            from versions window w as (partition by upper(rtrim(prd_key, ' '))
                                       order by prd_start_dt nulls first, prd_id)),
changes as (select *, substr(prd_key, 7) as product_number from chained
            where list_price > 0 and previous_list_price > 0 and list_price <> previous_list_price)
select prd_id, product_number, prd_start_dt as valid_from, previous_list_price, list_price,
       list_price - previous_list_price as price_change,
       (select avg(sls_price) from sales
        where upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
          and sls_order_dt >= since and sls_order_dt < prd_start_dt) as charged_before,
       (select avg(sls_price) from sales
        where upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
          and sls_order_dt >= prd_start_dt
          and (until is null or sls_order_dt < until)) as charged_after
from changes
"""
