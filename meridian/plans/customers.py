"""Customer analytics over the star schema and the cleansed CRM/ERP tables.

Per-customer aggregates are two-phase hash aggregations, so a customer who
buys far more often than the rest is combined map-side. Global rankings
(RFM quintiles) use the parallel rank of ``operators.keys`` rather than an
unpartitioned window.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import month_start
from meridian.functions.text import fold_key
from meridian.operators.graph import connected_components
from meridian.operators.history import next_in_group
from meridian.operators.keys import assign_surrogate_key, ntile_of_rank
from meridian.plans.gold import STAR_SCHEMA_SQL as _STAR
from meridian.plans.model import Warehouse
from meridian.plans.revenue import _sum0
from meridian.plans.silver import CUSTOMER_COLUMNS, cleanse_customer_fields
from meridian.settings import DEFAULT_AS_OF
from meridian.sources.raw import read_source


def _dated_customer_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def order_summary(fact: DataFrame) -> DataFrame:
    per = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _sum0("sales_amount").alias("revenue"))
    return per.select("*", (F.col("revenue") / F.col("orders")).cast("double")
                      .alias("avg_order_value"))


def customer_order_summary(spark: SparkSession, root: str,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime purchase summary per customer."""
    return order_summary(Warehouse.from_root(spark, root, as_of).fact_sales)


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    per = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"), _sum0("sales_amount").alias("revenue"))
    # A global top-n: each task keeps its n best before the final merge.
    best = per.orderBy(F.col("revenue").desc(), F.col("customer_key").asc()).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_key").asc())))
    names = customers.select("customer_key", "customer_number", "country")
    # At most n rows: broadcasting them is bounded by the report size.
    return (names.join(F.broadcast(ranked), "customer_key")
                 .select(F.col("rank").cast("int"), "customer_key", "customer_number",
                         "country", "orders", "revenue"))


def top_customers_by_revenue(spark: SparkSession, root: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The 100 customers with the highest revenue, with their country."""
    w = Warehouse.from_root(spark, root, as_of)
    return top_customers(w.fact_sales, w.dim_customers)


def rfm(fact: DataFrame, as_of: date) -> DataFrame:
    per = _dated_customer_rows(fact).groupBy("customer_key").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        _sum0("sales_amount").alias("monetary"))
    per = per.checkpoint(eager=True)
    total = F.lit(per.count())
    scores = {
        "r_score": F.col("recency_days").desc(),
        "f_score": F.col("frequency").asc(),
        "m_score": F.col("monetary").asc(),
    }
    measures = dict(zip(scores, ("recency_days", "frequency", "monetary"), strict=True))
    ranks = reduce(DataFrame.union, [
        assign_surrogate_key(per.select("customer_key", measures[name]),
                             [order, F.col("customer_key").asc()], "_rank")
        .select("customer_key", F.lit(name).alias("_score"), "_rank")
        for name, order in scores.items()])
    quintile = ntile_of_rank(F.col("_rank"), total, 5)
    scored = ranks.groupBy("customer_key").agg(
        *[F.max(F.when(F.col("_score") == name, quintile)).alias(name) for name in scores])
    result = per.join(scored, "customer_key")
    return result.select("customer_key", F.col("recency_days").cast("int"), "frequency",
                         "monetary", "r_score", "f_score", "m_score")


def rfm_scores(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores."""
    return rfm(Warehouse.from_root(spark, root, as_of).fact_sales, as_of)


def _customer_months(fact: DataFrame) -> DataFrame:
    return _dated_customer_rows(fact).select(
        "customer_key", month_start("order_date").alias("order_month")).distinct()


def _months_between(later: str, earlier: str):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohorts(fact: DataFrame) -> DataFrame:
    months = _customer_months(fact)
    first = months.groupBy("customer_key").agg(F.min("order_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(first, "customer_key")
                    .groupBy("cohort_month",
                             _months_between("order_month", "cohort_month").alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def cohort_retention(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each first-order cohort ordering again in each later month."""
    return cohorts(Warehouse.from_root(spark, root, as_of).fact_sales)


def monthly_activity(fact: DataFrame) -> DataFrame:
    months = _customer_months(fact)
    first = months.groupBy("customer_key").agg(F.min("order_month").alias("_first"))
    per = months.join(first, "customer_key").groupBy("order_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("order_month") == F.col("_first")).alias("new_customers"))
    return per.select("order_month", "active_customers", "new_customers",
                      (F.col("active_customers") - F.col("new_customers"))
                      .alias("returning_customers"))


def monthly_active_customers(spark: SparkSession, root: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Active, new and returning customers per order month."""
    return monthly_activity(Warehouse.from_root(spark, root, as_of).fact_sales)


def order_gaps(fact: DataFrame) -> DataFrame:
    # Distinct purchase days first: a customer's window then holds at most
    # one row per calendar day, however many lines they bought.
    days = _dated_customer_rows(fact).select("customer_key", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")))
    per = days.withColumn("_gap", gap).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"), F.max("_gap").alias("max_gap_days"))
    return per.where(F.col("order_days") >= 2).select(
        "customer_key", "order_days",
        (F.datediff("_last", "_first") / (F.col("order_days") - 1)).cast("double")
        .alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"))


def order_gaps_per_customer(spark: SparkSession, root: str,
                            as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Typical and longest time between a customer's purchase days."""
    return order_gaps(Warehouse.from_root(spark, root, as_of).fact_sales)


def without_orders(customers: DataFrame, fact: DataFrame) -> DataFrame:
    buyers = fact.select("customer_key").where(F.col("customer_key").isNotNull())
    return customers.join(buyers, "customer_key", "left_anti").select(
        "customer_key", "customer_id", "customer_number", "country", "create_date")


def customers_without_orders(spark: SparkSession, root: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers in the customer dimension who never appear in the sales fact."""
    w = Warehouse.from_root(spark, root, as_of)
    return without_orders(w.dim_customers, w.fact_sales)


def _crm_keys(customers: DataFrame) -> DataFrame:
    return customers.select(fold_key("cst_key").alias("_k")).where(F.col("_k").isNotNull()) \
        .distinct()


def unmatched_erp(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    keys = _crm_keys(customers)
    parts = []
    for source, df in (("demographics", demographics), ("locations", locations)):
        unmatched = df.join(keys, fold_key(df["cid"]) == keys["_k"], "left_anti")
        parts.append(unmatched.groupBy(fold_key("cid").alias("_g")).agg(
            F.min("cid").alias("cid"), F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "cid", "rows"))
    return parts[0].unionByName(parts[1])


def unmatched_erp_customers(spark: SparkSession, root: str,
                            as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """ERP customer keys, from demographics or locations, that match no CRM customer."""
    w = Warehouse.from_root(spark, root, as_of)
    return unmatched_erp(w.customers, w.demographics, w.locations)


def match_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    a = demographics.select(fold_key("cid").alias("_a")).distinct()
    loc = locations.select(fold_key("cid").alias("_l")).distinct()
    c = customers.select(fold_key("cst_key").alias("_k"))
    flags = (c.join(a, c["_k"] == a["_a"], "left").join(loc, c["_k"] == loc["_l"], "left")
              .select(F.col("_a").isNotNull().alias("_has_a"),
                      F.col("_l").isNotNull().alias("_has_l")))
    return flags.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("_has_a").alias("with_demographics"),
        F.count_if("_has_l").alias("with_location"),
        F.count_if(F.col("_has_a") & F.col("_has_l")).alias("with_both"),
        F.count_if(~F.col("_has_a") & ~F.col("_has_l")).alias("with_neither"))


def customer_match_coverage(spark: SparkSession, root: str,
                            as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How many CRM customers find demographics, location, both or neither."""
    w = Warehouse.from_root(spark, root, as_of)
    return match_coverage(w.customers, w.demographics, w.locations)


def identity_clusters(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Group customer ids sharing a (lower-cased full name, birth date)
    identity, transitively."""
    names = customers.select(
        "cst_id", F.concat_ws(" ", F.lower("cst_first_name"), F.lower("cst_last_name"))
        .alias("_name"), fold_key("cst_key").alias("_k"),
        (F.col("cst_first_name").isNull() | F.col("cst_last_name").isNull()).alias("_no_name"))
    births = demographics.where(F.col("bdate").isNotNull()).select(
        fold_key("cid").alias("_k"), "bdate").distinct()
    identities = (names.where(~F.col("_no_name")).join(births, "_k")
                  .select("cst_id", F.xxhash64("_name", "bdate").alias("_h"), "_name", "bdate"))
    # The hash only spreads the work; groups are the exact (name, date) pairs.
    members = identities.select("cst_id", F.struct("_h", "_name", "bdate").alias("_identity"))
    components = connected_components(members, "cst_id", "_identity")
    labelled = customers.select("cst_id").join(components, "cst_id", "left").select(
        "cst_id", F.coalesce("component", "cst_id").alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("cst_id", "cluster_id", "cluster_size")


def customer_identity_clusters(spark: SparkSession, root: str,
                               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """CRM customer ids that are the same person, by shared name and birth date."""
    w = Warehouse.from_root(spark, root, as_of)
    return identity_clusters(w.customers, w.demographics)


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Every distinct cleansed record of each customer with validity dates."""
    rows = cleanse_customer_fields(raw_customers.where(
        F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())).distinct()
    order = [F.col("cst_create_date").asc()] + [F.col(c).asc_nulls_first()
                                                 for c in CUSTOMER_COLUMNS[1:6]]
    with_next = next_in_group(rows, F.col("cst_id"), order, "cst_create_date", "_next")
    return with_next.select(*CUSTOMER_COLUMNS, F.col("cst_create_date").alias("valid_from"),
                            F.date_sub("_next", 1).alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded version of each CRM customer with validity dates."""
    return customer_versions(read_source(spark, root, "crm_cust_info"))


# Reference SQL (DuckDB dialect) over the raw tables, for the tests.

_AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"
_KEYED = "customer_key is not null and order_date is not null"
_CUSTOMER_MONTHS = f"""
, cm as (select distinct customer_key, cast(date_trunc('month', order_date) as date) as m
         from fact_sales where {_KEYED}),
fm as (select customer_key, min(m) as cohort_month from cm group by 1)
"""

CUSTOMER_ORDER_SUMMARY_SQL = _STAR + """
select customer_key, min(order_date) as first_order_date, max(order_date) as last_order_date,
       count(distinct order_number) as orders, count(*) as lines,
       coalesce(sum(sales_amount), 0)::bigint as revenue,
       cast(coalesce(sum(sales_amount), 0) as double) / count(distinct order_number)
         as avg_order_value
from fact_sales where customer_key is not null group by customer_key
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _STAR + """
, per_customer as (
  select customer_key, count(distinct order_number) as orders,
         coalesce(sum(sales_amount), 0)::bigint as revenue
  from fact_sales where customer_key is not null group by 1),
ranked as (select *, row_number() over (order by revenue desc, customer_key asc) as rk
           from per_customer)
select cast(r.rk as integer) as rank, r.customer_key, c.customer_number, c.country,
       r.orders, r.revenue
from ranked r join dim_customers c on c.customer_key = r.customer_key where r.rk <= 100
"""

RFM_SCORES_SQL = _STAR + f"""
, per_customer as (
  select customer_key,
         cast(datediff('day', max(order_date), {_AS_OF_SQL}) as integer) as recency_days,
         count(distinct order_number) as frequency,
         coalesce(sum(sales_amount), 0)::bigint as monetary
  from fact_sales where {_KEYED} group by 1)
select customer_key, recency_days, frequency, monetary,
       cast(ntile(5) over (order by recency_days desc, customer_key asc) as integer) as r_score,
       cast(ntile(5) over (order by frequency asc, customer_key asc) as integer) as f_score,
       cast(ntile(5) over (order by monetary asc, customer_key asc) as integer) as m_score
from per_customer
"""

COHORT_RETENTION_SQL = _STAR + _CUSTOMER_MONTHS + """
, sizes as (select cohort_month, count(*) as cohort_size from fm group by 1),
active as (
  select fm.cohort_month,
         cast((year(cm.m) - year(fm.cohort_month)) * 12 + month(cm.m) - month(fm.cohort_month)
              as integer) as months_since,
         count(*) as active_customers
  from cm join fm on fm.customer_key = cm.customer_key group by 1, 2)
select a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size as retention
from active a join sizes s on s.cohort_month = a.cohort_month
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _STAR + _CUSTOMER_MONTHS + """
select cm.m as order_month, count(*) as active_customers,
       count(*) filter (where cm.m = fm.cohort_month) as new_customers,
       count(*) - count(*) filter (where cm.m = fm.cohort_month) as returning_customers
from cm join fm on fm.customer_key = cm.customer_key group by cm.m
"""

ORDER_GAPS_PER_CUSTOMER_SQL = _STAR + f"""
, days as (select distinct customer_key, order_date from fact_sales where {_KEYED}),
gaps as (select customer_key, order_date,
                datediff('day', lag(order_date) over (partition by customer_key
                                                      order by order_date), order_date) as gap
         from days)
select customer_key, count(*) as order_days,
       datediff('day', min(order_date), max(order_date)) / (count(*) - 1) as mean_gap_days,
       cast(max(gap) as integer) as max_gap_days
from gaps group by customer_key having count(*) >= 2
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = _STAR + """
select customer_key, customer_id, customer_number, country, create_date
from dim_customers c
where not exists (select 1 from fact_sales f where f.customer_key = c.customer_key)
"""

_FOLD_SQL = "upper(rtrim({c}, ' '))"


def _unmatched_sql(source: str, table: str) -> str:
    return (f"select '{source}' as source, min(cid) as cid, count(*) as \"rows\" "
            f"from {table} e where not exists (select 1 from silver_customers c where "
            f"{_FOLD_SQL.format(c='c.cst_key')} = {_FOLD_SQL.format(c='e.cid')}) "
            f"group by {_FOLD_SQL.format(c='cid')}")


UNMATCHED_ERP_CUSTOMERS_SQL = (_STAR + _unmatched_sql("demographics", "silver_demographics")
                               + " union all " + _unmatched_sql("locations", "silver_locations"))

CUSTOMER_MATCH_COVERAGE_SQL = _STAR + """
, flags as (
  select exists (select 1 from silver_demographics d
                 where upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) as a,
         exists (select 1 from silver_locations l
                 where upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) as l
  from silver_customers c)
select count(*) as customers, count(*) filter (where a) as with_demographics,
       count(*) filter (where l) as with_location, count(*) filter (where a and l) as with_both,
       count(*) filter (where not a and not l) as with_neither
from flags
"""

CUSTOMER_HISTORY_SCD2_SQL = """
select *, valid_to is null as is_current
from (select cst_id, cst_key, cst_first_name, cst_last_name, cst_marital_status, cst_gndr,
             cst_create_date, cst_create_date as valid_from,
             lead(cst_create_date) over (
               partition by cst_id
               order by cst_create_date, cst_key asc nulls first, cst_first_name asc nulls first,
                        cst_last_name asc nulls first, cst_marital_status asc nulls first,
                        cst_gndr asc nulls first) - 1 as valid_to
      from (select distinct cst_id, cst_key, trim(cst_first_name, ' ') as cst_first_name,
                   trim(cst_last_name, ' ') as cst_last_name,
                   case upper(trim(cst_marital_status, ' ')) when 'M' then 'Married'
                        when 'S' then 'Single' else 'N/A' end as cst_marital_status,
                   case upper(trim(cst_gndr, ' ')) when 'M' then 'Male' when 'F' then 'Female'
                        else 'N/A' end as cst_gndr,
                   cst_create_date
            from crm_cust_info
            where cst_id is not null and cst_create_date is not null) cleansed) versions
"""
