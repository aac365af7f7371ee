"""CRM customers who are the same person, merged into one record each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.joins import KEY_LOOKUP_ROW_LIMIT, broadcast_if_bounded
from meridian.plans.customers import identity_clusters
from meridian.plans.model import Warehouse
from meridian.settings import DEFAULT_AS_OF, UNKNOWN, scratch_path


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _latest(column: str, known: Column | None = None) -> Column:
    """The value of the person's latest record (NULL dates last, then the higher id),
    or of the latest one that fulfils ``known``. A maximum, so it combines map-side."""
    record = F.struct("cst_create_date", "cst_id", column)
    return F.max(record if known is None else F.when(known, record))[column]


def merged_people(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """One record per person: names from the latest record, marital status and gender
    from the latest that knows them. ``persons`` maps cst_id to person_id."""
    return customers.join(persons, "cst_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("customer_ids"),
        _latest("cst_first_name").alias("first_name"), _latest("cst_last_name").alias("last_name"),
        *[F.coalesce(_latest(c, F.col(c) != UNKNOWN), F.lit(UNKNOWN)).alias(name)
          for c, name in (("cst_marital_status", "marital_status"), ("cst_gndr", "gender"))])


def purchases_by_person(sales: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct orders and revenue over all ids of a person. Lines are first summed
    by order, so that a person with very many purchases is spread over tasks."""
    known = broadcast_if_bounded(persons, KEY_LOOKUP_ROW_LIMIT)
    return sales.join(known, sales["sls_cust_id"] == known["cst_id"]) \
        .groupBy("person_id", "sls_ord_num").agg(F.sum(F.col("sls_sales").cast("long")).alias("amount")) \
        .groupBy("person_id").agg(F.count("sls_ord_num").alias("orders"),
                                  F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))


def merge_duplicate_customers(spark: SparkSession, root: str, folder: str | None = None,
                              as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Store in ``folder`` who each customer id is (``person_ids``) and one record per
    person with the purchases of all their ids (``people``), and return the latter."""
    w, target = Warehouse.from_root(spark, root, as_of), folder or scratch_path(spark, "people")
    persons = _stored(identity_clusters(w.customers, w.demographics).select(
        "cst_id", F.col("cluster_id").alias("person_id")), f"{target}/person_ids")
    people = merged_people(w.customers, persons).join(purchases_by_person(w.sales, persons), "person_id", "left")
    return _stored(people.select(
        "person_id", "customer_ids", "first_name", "last_name", "marital_status", "gender",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0)).alias("revenue")),
        f"{target}/people")
