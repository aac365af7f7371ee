"""Operational reports: shipping, baskets, product versions, reconciliation.

All of them are declarative DataFrame plans: filters and projections fuse
into the scan stage, aggregations combine map-side, and lookups are equi-joins
that adaptive execution can broadcast or split when a key is hot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions import (
    fold_key,
    month_start,
    parse_int_date,
    product_number_of_key,
    repair_amount,
    repair_price,
)
from meridian.functions.money import int_or_null
from meridian.operators.history import next_in_group
from meridian.plans import checks
from meridian.plans.gold import STAR_SCHEMA_SQL as _STAR
from meridian.plans.model import Warehouse
from meridian.plans.revenue import _sum0
from meridian.plans.silver import (
    SILVER_SALES_SQL,
    product_version_order,
    silver_products,
    silver_sales,
)
from meridian.settings import DEFAULT_AS_OF
from meridian.sources.raw import read_source
from meridian.sources.schemas import RAW_SCHEMAS


def shipping(fact: DataFrame) -> DataFrame:
    od, sd, dd = F.col("order_date"), F.col("ship_date"), F.col("due_date")
    return fact.where(od.isNotNull()).groupBy(month_start(od).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(sd).alias("dated_lines"),
        F.avg(F.datediff(sd, od)).cast("double").alias("avg_ship_days"),
        F.count_if(sd > dd).alias("late_lines"),
        F.count_if(sd < od).alias("shipped_before_order"))


def shipping_performance(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Shipping lead time and punctuality per order month."""
    return shipping(Warehouse.from_root(spark, root, as_of).fact_sales)


def late(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("ship_date") > F.col("due_date")).select(
        "order_number", "product_key", "customer_key", "order_date", "ship_date", "due_date",
        F.datediff("ship_date", "due_date").cast("int").alias("days_late"))


def late_shipments(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales lines shipped after their due date, with days late."""
    return late(Warehouse.from_root(spark, root, as_of).fact_sales)


# Sales lines grouped by one task, so that its memory doesn't grow with the table.
LINES_PER_TASK = 500_000


def basket_sizes(fact: DataFrame, lines: int) -> DataFrame:
    """Orders and lines per number of distinct products in an order. The orders are
    divided among tasks by ``lines``, about how many ``fact`` has."""
    tasks = -(-lines // LINES_PER_TASK) or 1
    per_order = fact.repartition(tasks, "order_number").groupBy("order_number").agg(
        F.count_distinct("product_key").cast("int").alias("basket_size"),
        F.count(F.lit(1)).alias("_lines"))
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_lines").cast("long").alias("lines"))


def basket_size_distribution(spark: SparkSession, root: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How many orders contain one, two, three or more distinct products."""
    warehouse = Warehouse.from_root(spark, root, as_of)
    return basket_sizes(warehouse.fact_sales, warehouse.raw.sales.count())


def product_pairs(fact: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs held together by at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if each of its products does, so
    baskets are first cut to such products (a semi-join on a per-product
    count) before orders are paired with themselves; the self-join then
    covers only frequent products, and adaptive execution splits an order
    whose basket is unusually large across several tasks.
    """
    # One distinct (order, product) shuffle serves both the baskets and the
    # order total (orders without a known product included).
    order_products = fact.select("order_number", "product_key").distinct()
    baskets = order_products.where(F.col("product_key").isNotNull())
    per_product = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = per_product.where(F.col("_orders") >= min_orders)
    kept = baskets.join(frequent.select("product_key"), "product_key", "left_semi")
    a = kept.select("order_number", F.col("product_key").alias("product_a"))
    b = kept.select(F.col("order_number").alias("_o"), F.col("product_key").alias("product_b"))
    pairs = a.join(b, (a["order_number"] == b["_o"]) & (a["product_a"] < b["product_b"]))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")) \
        .where(F.col("orders") >= min_orders)
    total_orders = order_products.agg(F.count_distinct("order_number")).scalar()
    with_a = counted.join(frequent.select(F.col("product_key").alias("product_a"), "_orders"),
                          "product_a")
    return with_a.select(
        "product_a", "product_b", "orders",
        (F.col("orders") / total_orders).cast("double").alias("support"),
        (F.col("orders") / F.col("_orders")).cast("double").alias("confidence_ab"))


def product_pairs_in_orders(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                            min_orders: int = 5) -> DataFrame:
    """Pairs of products bought together in at least five orders, with support."""
    return product_pairs(Warehouse.from_root(spark, root, as_of).fact_sales, min_orders)


def version_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines joined to the product version valid on the order date."""
    p = products.select(F.col("prd_key").alias("_pk"), "prd_id", "prd_cost",
                        "prd_start_dt", "prd_end_dt")
    od = sales["sls_order_dt"]
    cond = ((fold_key(sales["sls_prd_key"]) == fold_key(p["_pk"]))
            & (p["prd_start_dt"] <= od)
            & (p["prd_end_dt"].isNull() | (od <= p["prd_end_dt"])))
    joined = sales.join(p, cond, "left")
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales", "prd_id",
        F.col("prd_cost").alias("unit_cost"),
        (F.col("sls_quantity").cast("long") * F.col("prd_cost").cast("long"))
        .alias("cost_of_goods"))


def sales_at_version_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each sales line valued at the cost of the version valid on its order date."""
    sales = silver_sales(read_source(spark, root, "crm_sales_details"))
    products = silver_products(read_source(spark, root, "crm_prd_info"))
    return version_cost(sales, products)


def cost_history(raw_products: DataFrame) -> DataFrame:
    """Each version with the previous version's cost, per raw product key."""
    key = fold_key("prd_key")
    # A per-row tag ends both orders, so identical copies get the same
    # positions in the forward (next start) and backward (previous cost) pass.
    order = product_version_order() + [F.col("_row").asc()]
    reverse = [F.col("prd_start_dt").desc_nulls_last(), F.col("prd_id").desc(),
               F.col("_row").desc()]
    costed = raw_products.withColumn("_cost", F.coalesce(F.col("prd_cost"), F.lit(0))) \
        .withColumn("_row", F.monotonically_increasing_id())
    with_next = next_in_group(costed, key, order, "prd_start_dt", "_next_start")
    with_prev = next_in_group(with_next, key, reverse, "_cost", "previous_cost")
    change = int_or_null(F.col("_cost").cast("long") - F.col("previous_cost").cast("long"))
    return with_prev.select(
        "prd_id", product_number_of_key("prd_key").alias("prd_key"), "prd_start_dt",
        F.date_sub("_next_start", 1).alias("prd_end_dt"), F.col("_cost").alias("prd_cost"),
        "previous_cost", change.alias("cost_change"))


def product_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product version with the previous version's cost and the change."""
    return cost_history(read_source(spark, root, "crm_prd_info"))


def overlapping_versions(raw_products: DataFrame) -> DataFrame:
    """Pairs of versions of one product whose source validity periods overlap."""
    periods = (raw_products.where(F.col("prd_start_dt").isNotNull()
                                  & (F.col("prd_end_dt").isNull()
                                     | (F.col("prd_end_dt") >= F.col("prd_start_dt"))))
               .select("prd_id", "prd_key", fold_key("prd_key").alias("_k"),
                       "prd_start_dt", "prd_end_dt").distinct())
    a = periods.select(F.col("prd_id").alias("prd_id_a"), F.col("_k"),
                       F.col("prd_key").alias("_key_a"),
                       F.col("prd_start_dt").alias("_sa"), F.col("prd_end_dt").alias("_ea"))
    b = periods.select(F.col("prd_id").alias("prd_id_b"), F.col("_k").alias("_kb"),
                       F.col("prd_key").alias("_key_b"),
                       F.col("prd_start_dt").alias("_sb"), F.col("prd_end_dt").alias("_eb"))
    cond = ((a["_k"] == b["_kb"]) & (a["prd_id_a"] < b["prd_id_b"])
            & (a["_ea"].isNull() | (b["_sb"] <= a["_ea"]))
            & (b["_eb"].isNull() | (a["_sa"] <= b["_eb"])))
    pairs = a.join(b, cond)
    group_key = raw_products.groupBy(fold_key("prd_key").alias("_k")).agg(
        F.min("prd_key").alias("prd_key"))
    return pairs.join(group_key, "_k").select("prd_key", "prd_id_a", "prd_id_b")


def version_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of versions of one product whose source validity periods overlap."""
    return overlapping_versions(read_source(spark, root, "crm_prd_info"))


def uncategorized(products: DataFrame) -> DataFrame:
    return products.where(F.col("category").isNull()).select(
        "product_key", "product_number", "product_name", "category_id")


def products_without_category(spark: SparkSession, root: str,
                              as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Current products whose category code finds no row in the category lookup."""
    return uncategorized(Warehouse.from_root(spark, root, as_of).dim_products)


def repeated_lines(raw_sales: DataFrame) -> DataFrame:
    columns = [f.name for f in RAW_SCHEMAS["crm_sales_details"].fields]
    return (raw_sales.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") > 1))


def duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales lines that occur more than once, with their number of copies."""
    return repeated_lines(read_source(spark, root, "crm_sales_details"))


def orphans_by_month(fact: DataFrame) -> DataFrame:
    pk_null, ck_null = F.col("product_key").isNull(), F.col("customer_key").isNull()
    orphan_amount = F.when(pk_null | ck_null, F.col("sales_amount").cast("long"))
    return fact.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(pk_null).alias("unknown_product"),
        F.count_if(ck_null).alias("unknown_customer"),
        F.coalesce(F.sum(orphan_amount), F.lit(0)).cast("long").alias("unknown_revenue"))


def orphan_sales_by_month(spark: SparkSession, root: str,
                          as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales lines per order month whose product or customer is unknown."""
    return orphans_by_month(Warehouse.from_root(spark, root, as_of).fact_sales)


def _stage(df: DataFrame, name: str, amount: str, order: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("lines"), _sum0(amount).alias("amount"),
                  F.count_distinct(order).alias("distinct_orders")) \
        .select(F.lit(name).alias("stage"), "lines", "amount", "distinct_orders")


def reconcile(raw_sales: DataFrame, sales: DataFrame, fact: DataFrame) -> DataFrame:
    raw = _stage(raw_sales, "raw", "sls_sales", "sls_ord_num")
    slv = _stage(sales, "silver", "sls_sales", "sls_ord_num")
    fct = _stage(fact, "fact", "sales_amount", "order_number")
    stages = raw.unionByName(slv).unionByName(fct)
    silver_lines = sales.agg(F.count(F.lit(1))).scalar()
    return stages.select(
        "stage", "lines", "amount", "distinct_orders",
        F.when(F.col("stage") == "fact", F.col("lines") - silver_lines)
         .otherwise(F.lit(0)).cast("long").alias("fanout_rows"))


def reconcile_layers(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Row counts and sales totals from raw sales through silver to the fact."""
    w = Warehouse.from_root(spark, root, as_of)
    return reconcile(w.raw.sales, w.sales, w.fact_sales)


def repair_summary(raw_sales: DataFrame) -> DataFrame:
    """How many lines each sales cleansing rule changed or could not fix,
    in one pass: raw and cleansed values are computed side by side."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    both = raw_sales.select(
        F.col(s).alias("_raw_sales"), F.col(p).alias("_raw_price"),
        F.col("sls_order_dt").alias("_raw_od"), F.col("sls_ship_dt").alias("_raw_sd"),
        F.col("sls_due_dt").alias("_raw_dd"),
        repair_amount(s, q, p).alias(s), F.col(q), repair_price(s, q, p).alias(p),
        parse_int_date("sls_order_dt").alias("_od"), parse_int_date("sls_ship_dt").alias("_sd"),
        parse_int_date("sls_due_dt").alias("_dd"))
    sv, qv, pv = F.col(s), F.col(q), F.col(p)
    return both.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("_raw_sales").eqNullSafe(sv)).alias("amount_changed"),
        F.count_if(~F.col("_raw_price").eqNullSafe(pv)).alias("price_changed"),
        F.count_if(sv.isNull()).alias("amount_missing"),
        F.count_if(pv.isNull()).alias("price_missing"),
        F.count_if(F.col("_raw_od").isNotNull() & F.col("_od").isNull()).alias("order_date_invalid"),
        F.count_if(F.col("_raw_sd").isNotNull() & F.col("_sd").isNull()).alias("ship_date_invalid"),
        F.count_if(F.col("_raw_dd").isNotNull() & F.col("_dd").isNull()).alias("due_date_invalid"),
        F.count_if(checks.arithmetic_broken(sv, qv, pv)).alias("still_failing"))


def sales_repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count how many sales lines each cleansing rule changed or could not fix."""
    return repair_summary(read_source(spark, root, "crm_sales_details"))



# Reference SQL (DuckDB dialect) over the raw tables, for the tests.

SHIPPING_PERFORMANCE_SQL = _STAR + """
select cast(date_trunc('month', order_date) as date) as order_month, count(*) as lines,
       count(ship_date) as dated_lines,
       cast(avg(datediff('day', order_date, ship_date)) as double) as avg_ship_days,
       count(*) filter (where ship_date > due_date) as late_lines,
       count(*) filter (where ship_date < order_date) as shipped_before_order
from fact_sales where order_date is not null group by 1
"""

LATE_SHIPMENTS_SQL = _STAR + """
select order_number, product_key, customer_key, order_date, ship_date, due_date,
       cast(datediff('day', due_date, ship_date) as integer) as days_late
from fact_sales where ship_date > due_date
"""

BASKET_SIZE_DISTRIBUTION_SQL = _STAR + """
, per_order as (select order_number, cast(count(distinct product_key) as integer) as basket_size,
                       count(*) as lines from fact_sales group by order_number)
select basket_size, count(*) as orders, sum(lines)::bigint as lines
from per_order group by basket_size
"""

PRODUCT_PAIRS_IN_ORDERS_SQL = _STAR + """
, baskets as (select distinct order_number, product_key from fact_sales
              where product_key is not null),
per_product as (select product_key, count(*) as n from baskets group by 1),
total as (select count(distinct order_number) as t from fact_sales),
pairs as (select x.product_key as product_a, y.product_key as product_b, count(*) as orders
          from baskets x join baskets y
            on x.order_number = y.order_number and x.product_key < y.product_key
          group by 1, 2 having count(*) >= 5)
select pairs.product_a, pairs.product_b, pairs.orders, pairs.orders / total.t as support,
       pairs.orders / per_product.n as confidence_ab
from pairs join per_product on per_product.product_key = pairs.product_a cross join total
"""

SALES_AT_VERSION_COST_SQL = _STAR + """
select s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_quantity, s.sls_sales, p.prd_id,
       p.prd_cost as unit_cost, cast(s.sls_quantity as bigint) * p.prd_cost as cost_of_goods
from silver_sales s left join silver_products p
  on upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 and p.prd_start_dt <= s.sls_order_dt
 and (p.prd_end_dt is null or s.sls_order_dt <= p.prd_end_dt)
"""

PRODUCT_COST_HISTORY_SQL = """
select prd_id, substr(raw_key, 7) as prd_key, prd_start_dt,
       lead(prd_start_dt) over w - 1 as prd_end_dt, cost as prd_cost,
       lag(cost) over w as previous_cost, cost - lag(cost) over w as cost_change
from (select prd_id, prd_key as raw_key, prd_start_dt, coalesce(prd_cost, 0) as cost
      from crm_prd_info) p
window w as (partition by upper(rtrim(raw_key, ' ')) order by prd_start_dt asc nulls first,
             prd_id asc)
"""

VERSION_OVERLAP_CHECK_SQL = """
with periods as (
  select distinct prd_id, upper(rtrim(prd_key, ' ')) as k, prd_start_dt as s, prd_end_dt as e
  from crm_prd_info
  where prd_start_dt is not null and (prd_end_dt is null or prd_end_dt >= prd_start_dt)),
groups as (select upper(rtrim(prd_key, ' ')) as k, min(prd_key) as prd_key
           from crm_prd_info group by 1)
select g.prd_key, a.prd_id as prd_id_a, b.prd_id as prd_id_b
from periods a join periods b
  on a.k = b.k and a.prd_id < b.prd_id
 and (a.e is null or b.s <= a.e) and (b.e is null or a.s <= b.e)
join groups g on g.k = a.k
"""

PRODUCTS_WITHOUT_CATEGORY_SQL = _STAR + """
select product_key, product_number, product_name, category_id
from dim_products where category is null
"""

DUPLICATE_SALES_LINES_SQL = """
select sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price, count(*) as copies
from crm_sales_details group by all having count(*) > 1
"""

ORPHAN_SALES_BY_MONTH_SQL = _STAR + """
select cast(date_trunc('month', order_date) as date) as order_month, count(*) as lines,
       count(*) filter (where product_key is null) as unknown_product,
       count(*) filter (where customer_key is null) as unknown_customer,
       coalesce(sum(sales_amount) filter (where product_key is null or customer_key is null),
                0)::bigint as unknown_revenue
from fact_sales group by 1
"""

RECONCILE_LAYERS_SQL = _STAR + """
, stages as (
  select 'raw' as stage, count(*) as lines, coalesce(sum(sls_sales), 0)::bigint as amount,
         count(distinct sls_ord_num) as distinct_orders from crm_sales_details
  union all
  select 'silver', count(*), coalesce(sum(sls_sales), 0)::bigint, count(distinct sls_ord_num)
  from silver_sales
  union all
  select 'fact', count(*), coalesce(sum(sales_amount), 0)::bigint, count(distinct order_number)
  from fact_sales)
select stage, lines, amount, distinct_orders,
       cast(case when stage = 'fact' then lines - (select count(*) from silver_sales) else 0 end
            as bigint) as fanout_rows
from stages
"""

_RAW_AND_SILVER_SALES_SQL = SILVER_SALES_SQL.replace(
    "select sls_ord_num,",
    "select sls_sales as raw_sales, sls_price as raw_price, sls_order_dt as raw_od, "
    "sls_ship_dt as raw_sd, sls_due_dt as raw_dd, sls_ord_num,", 1)

SALES_REPAIR_SUMMARY_SQL = f"""
select count(*) as lines,
       count(*) filter (where raw_sales is distinct from sls_sales) as amount_changed,
       count(*) filter (where raw_price is distinct from sls_price) as price_changed,
       count(*) filter (where sls_sales is null) as amount_missing,
       count(*) filter (where sls_price is null) as price_missing,
       count(*) filter (where raw_od is not null and sls_order_dt is null) as order_date_invalid,
       count(*) filter (where raw_sd is not null and sls_ship_dt is null) as ship_date_invalid,
       count(*) filter (where raw_dd is not null and sls_due_dt is null) as due_date_invalid,
       count(*) filter (where sls_sales is null or sls_sales <= 0 or sls_price is null
                        or sls_price <= 0
                        or coalesce(cast(sls_sales as bigint)
                                    <> cast(sls_quantity as bigint)
                                       * abs(cast(sls_price as bigint)), false)) as still_failing
from ({_RAW_AND_SILVER_SALES_SQL}) both_forms
"""
