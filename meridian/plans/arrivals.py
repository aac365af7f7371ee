"""Reports on when orders reach the warehouse, from the log of nightly loads.

Both the sales lines and the log are reduced to one row per order before they
meet, so an order that was sent again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions import month_start
from meridian.plans.revenue import _sum0
from meridian.plans.silver import SILVER_SALES_SQL, cleansed_sales
from meridian.sources.raw import read_source


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """The earliest known arrival of each order."""
    return arrivals.where(F.col("arrived_at").isNotNull()) \
        .groupBy("sls_ord_num").agg(F.min("arrived_at").alias("arrived_at"))


def load_lateness(sales: DataFrame, arrivals: DataFrame, late_days: int = 14) -> DataFrame:
    """Per load: orders, late orders, and by how many days a watermark must trail
    the newest order date of earlier loads to drop none of its orders."""
    orders = sales.where(F.col("sls_order_dt").isNotNull()) \
        .groupBy("sls_ord_num").agg(F.min("sls_order_dt").alias("ordered"))
    delay = F.datediff(F.col("arrived_at").cast("date"), F.col("ordered"))
    loads = orders.join(first_arrivals(arrivals), "sls_ord_num").groupBy("arrived_at").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delay > late_days).alias("late_orders"),
        F.max(delay).alias("max_days_late"), F.min("ordered").alias("_first"),
        F.max("ordered").alias("_last"))
    # One row per nightly load: few, however many orders there are.
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    behind = F.datediff(F.max("_last").over(earlier), F.col("_first"))
    return loads.select("arrived_at", "orders", "late_orders", "max_days_late",
                        F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).alias("watermark_days"))


def late_arriving_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that arrive long after their order date, per load, to size a stream's watermark."""
    return load_lateness(cleansed_sales(spark, root), read_source(spark, root, "crm_order_arrivals"))


def revenue_revisions(sales: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Revenue per order month, split by whether it had arrived when the month closed.
    The load in the night after the month's last day still counts."""
    month = month_start("sls_order_dt")
    orders = sales.where(F.col("sls_order_dt").isNotNull()) \
        .groupBy("sls_ord_num", month.alias("order_month")).agg(_sum0("sls_sales").alias("revenue"))
    arrived = F.col("arrived_at").cast("date")
    closing = F.add_months("order_month", 1)
    part = F.when(arrived <= closing, "at_close").when(arrived > closing, "later").otherwise("unlogged")
    rows = orders.join(first_arrivals(arrivals), "sls_ord_num", "left").withColumn("_part", part)
    parts = [F.coalesce(F.sum(F.when(F.col("_part") == name, F.col("revenue"))), F.lit(0))
             .alias(f"revenue_{name}") for name in ("at_close", "later", "unlogged")]
    return rows.groupBy("order_month").agg(*parts, F.sum("revenue").alias("revenue"))


def month_end_revenue_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's revenue was revised by orders that arrived after its end."""
    return revenue_revisions(cleansed_sales(spark, root), read_source(spark, root, "crm_order_arrivals"))


# Reference SQL (DuckDB dialect) for the tests.
_ARRIVALS_SQL = f"""
with sales as ({SILVER_SALES_SQL}),
arrival as (select sls_ord_num, min(arrived_at) as arrived_at from crm_order_arrivals group by 1)
"""

LATE_ARRIVING_ORDERS_SQL = _ARRIVALS_SQL + """
, dated as (select sls_ord_num, min(sls_order_dt) as ordered from sales group by 1),
known as (select *, cast(arrived_at as date) - ordered as days
          from dated join arrival using (sls_ord_num)
          where ordered is not null and arrived_at is not null),
loads as (select arrived_at, count(*) as orders, count(*) filter (days > 14) as late_orders,
                 max(days) as max_days_late, min(ordered) as first_day from known group by 1)
select arrived_at, orders, late_orders, max_days_late,
       greatest(0, coalesce((select max(k.ordered) from known k where k.arrived_at < l.arrived_at)
                            - first_day, 0)) as watermark_days
from loads l
"""

MONTH_END_REVENUE_REVISIONS_SQL = _ARRIVALS_SQL + """
, lines as (select cast(date_trunc('month', sls_order_dt) as date) as order_month,
                   coalesce(sls_sales, 0) as amount, cast(arrived_at as date) as arrived,
                   cast(date_trunc('month', sls_order_dt) + interval 1 month as date) as closing
            from sales left join arrival using (sls_ord_num) where sls_order_dt is not null)
select order_month,
       cast(coalesce(sum(amount) filter (arrived <= closing), 0) as bigint) as revenue_at_close,
       cast(coalesce(sum(amount) filter (arrived > closing), 0) as bigint) as revenue_later,
       cast(coalesce(sum(amount) filter (arrived is null), 0) as bigint) as revenue_unlogged,
       cast(sum(amount) as bigint) as revenue
from lines group by 1
"""
