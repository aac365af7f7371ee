"""Warehouse jobs: full refresh, safe publishing, audit, restore and reports."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meridian.plans import jobs
from meridian.sources.raw import read_raw_tables
from meridian.sources.schemas import SOURCE_TABLES
from meridian.sources import store
from meridian.sources.store import TableStore


class Stop(RuntimeError):
    pass


def _stop_after(n):
    seen = []

    def hook(_):
        seen.append(1)
        if len(seen) >= n:
            raise Stop("stopped for the test")
    return hook


def _forget_names(spark):
    for layer in ("bronze", "silver", "gold"):
        names = jobs.GOLD_TABLES if layer == "gold" else SOURCE_TABLES + (jobs.REJECTS_TABLE,)
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def root(sf0001):
    return sf0001


def test_define_layers_twice_leaves_empty_typed_tables(spark, scratch, root):
    first = _counts(jobs.define_layers(spark, root, f"{scratch}/wh"))
    second = _counts(jobs.define_layers(spark, root, f"{scratch}/wh"))
    assert first == second and len(first) == 71
    assert spark.table("silver.crm_prd_info").columns[:3] == ["prd_id", "cat_id", "prd_key"]
    assert spark.table("bronze.crm_sales_details").count() == 0
    types = {(r[0], r[1], r[3]): r[4] for r in first}
    assert types[("silver", "crm_sales_details", "sls_order_dt")] == "date"
    assert types[("silver", "crm_cust_info", "dwh_create_date")] == "timestamp_ntz"


def test_refresh_twice_gives_same_tables_and_audits_each_run(spark, scratch, root):
    wh = f"{scratch}/wh"
    first = _counts(jobs.refresh_warehouse(spark, root, wh))
    fact_one = spark.table("gold.fact_sales").collect()
    second = _counts(jobs.refresh_warehouse(spark, root, wh))
    assert first == second and len(first) == 15
    assert Counter(fact_one) == Counter(spark.table("gold.fact_sales").collect())
    audit = TableStore(spark, wh).audit()
    assert audit.select("run_id").distinct().count() == 2
    assert audit.where(F.col("status") == "succeeded").count() == 30
    published = {(r.layer, r.table_name): r.row_count for r in jobs.published_counts(spark).collect()}
    assert published == {(a, b): c for a, b, c in first}


def test_interrupted_run_never_publishes_and_rerun_recovers(spark, scratch, root):
    wh = f"{scratch}/wh"
    good = _counts(jobs.refresh_warehouse(spark, root, wh))
    before = spark.table("gold.fact_sales").inputFiles()
    sources = read_raw_tables(spark, root).by_name()
    with pytest.raises(Stop):
        jobs.run_refresh(spark, sources, wh, after_write=_stop_after(9))
    assert spark.table("gold.fact_sales").inputFiles() == before
    assert _counts(jobs.refresh_warehouse(spark, root, wh)) == good
    runs = TableStore(spark, wh).audit().groupBy("run_id").agg(
        F.count_if(F.col("status") == "succeeded").alias("ok")).collect()
    # Writes of one layer run together, so the stopped run finished its layer.
    ok = sorted(r.ok for r in runs)
    assert 9 <= ok[0] < 15 and ok[1:] == [15, 15]


def test_restore_republishes_last_complete_run(spark, scratch, root):
    wh = f"{scratch}/wh"
    good = _counts(jobs.refresh_warehouse(spark, root, wh))
    with pytest.raises(Stop):
        jobs.run_refresh(spark, read_raw_tables(spark, root).by_name(), wh,
                         after_write=_stop_after(12))
    _forget_names(spark)
    assert _counts(jobs.restore_last_good_run(spark, wh)) == good


def test_the_last_good_run_is_restored_though_the_clock_was_set_back(spark, scratch, root, monkeypatch):
    class LongAgo(datetime):
        @classmethod
        def now(cls, tz=None):
            return cls(2001, 1, 1, tzinfo=tz)

    wh = f"{scratch}/wh"
    jobs.refresh_warehouse(spark, root, wh)
    monkeypatch.setattr(store, "datetime", LongAgo)
    jobs.refresh_warehouse(spark, root, wh)
    latest = spark.table("gold.fact_sales").inputFiles()
    _forget_names(spark)
    jobs.restore_last_good_run(spark, wh)
    assert spark.table("gold.fact_sales").inputFiles() == latest


def test_restore_without_a_good_run_fails(spark, scratch, root):
    wh = f"{scratch}/wh"
    with pytest.raises(Stop):
        jobs.run_refresh(spark, read_raw_tables(spark, root).by_name(), wh,
                         after_write=_stop_after(3))
    with pytest.raises(RuntimeError):
        jobs.restore_last_good_run(spark, wh)


def test_reject_limit_fails_after_writing_rejects(spark, scratch, root):
    wh = f"{scratch}/wh"
    jobs.load_bronze(spark, root, wh)
    loaded = spark.table("bronze.crm_sales_details").inputFiles()
    with pytest.raises(jobs.RejectLimitExceeded):
        jobs.load_bronze(spark, root, wh, max_errors=0)
    assert spark.table("bronze.crm_sales_details").inputFiles() == loaded


def test_rejects_name_first_long_column_and_law_holds(spark, scratch, root):
    stats = jobs.load_bronze(spark, root, f"{scratch}/wh").collect()
    assert all(r.rows_read == r.rows_loaded + r.rows_rejected for r in stats)
    rejects = spark.table(f"bronze.{jobs.REJECTS_TABLE}").collect()
    assert len(rejects) == sum(r.rows_rejected for r in stats) > 0
    assert all(r.reason.startswith("too_long:") for r in rejects)
    loaded = spark.table("bronze.crm_cust_info")
    assert loaded.where(F.char_length("cst_last_name") > 50).count() == 0


def test_quality_report_has_every_check(spark, scratch, root):
    report = jobs.quality_report(spark, root, f"{scratch}/wh").collect()
    assert len(report) == 22
    by_name = {r.check_name: r for r in report}
    assert by_name["check_customer_id_unique"].passed
    assert by_name["check_key_prefix"].passed
    assert by_name["check_fact_references"].table_name == "gold.fact_sales"
    assert all(r.passed == (r.violations == 0) for r in report)


def test_audit_rows_match_written_counts(spark, scratch, root):
    audit = jobs.load_audit(spark, root, f"{scratch}/wh").collect()
    assert len(audit) == 15
    counts = {(r.layer, r.table_name): r.row_count for r in jobs.published_counts(spark).collect()}
    for r in audit:
        assert r.status == "succeeded" and r.error_message is None
        assert r.rows_written == counts[(r.layer, r.table_name)]
        assert r.ended_at >= r.started_at


def test_odd_extracts_refresh(spark, scratch, data_root):
    counts = _counts(jobs.refresh_warehouse(spark, os.path.join(data_root, "odd"),
                                            f"{scratch}/wh"))
    assert len(counts) == 15 and all(c >= 0 for _, _, c in counts)


def test_views_may_read_views(spark):
    from meridian.sources.store import publish_view
    publish_view(spark, "numbers_view", spark.range(5))
    publish_view(spark, "even_numbers_view", "select id from numbers_view where id % 2 = 0")
    assert [r.id for r in spark.table("even_numbers_view").orderBy("id").collect()] == [0, 2, 4]


def _small_extracts(spark, root, folder, last_name):
    """The extracts of ``root``, with one customer of the given name and no locations."""
    for name, df in read_raw_tables(spark, root).by_name().items():
        if name == "crm_cust_info":
            df = df.where("cst_id is not null").limit(1).withColumn("cst_last_name", F.lit(last_name))
        if name == "erp_loc_a101":
            df = df.where("false")
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_empty_and_fully_rejected_extracts_load(spark, scratch, root):
    folder = _small_extracts(spark, root, f"{scratch}/in", "x" * 51)
    stats = {r.table_name: tuple(r)[1:] for r in jobs.load_bronze(spark, folder, f"{scratch}/wh").collect()}
    assert len(stats) == 6
    assert stats["erp_loc_a101"] == (0, 0, 0)
    assert stats["crm_cust_info"] == (1, 0, 1)
    assert spark.table("bronze.crm_cust_info").count() == 0
    assert spark.table("bronze.bronze_rejects").where("table_name = 'crm_cust_info'").count() == 1


def test_too_many_rejects_are_audited_as_a_failure(spark, scratch, root):
    with pytest.raises(jobs.RejectLimitExceeded):
        jobs.load_bronze(spark, root, f"{scratch}/wh", max_errors=0)
    failed = TableStore(spark, f"{scratch}/wh").audit().where("status = 'failed'").collect()
    assert [r.table_name for r in failed] == [jobs.REJECTS_TABLE]
    assert failed[0].error_message.startswith("RejectLimitExceeded: ")


def test_failed_publish_leaves_every_name_where_it_was(spark, scratch, root, monkeypatch):
    jobs.load_bronze(spark, root, f"{scratch}/wh")
    before = {name: spark.table(f"bronze.{name}").inputFiles() for name in SOURCE_TABLES}
    move, moved = TableStore.move_table, []

    def fail_at_fourth(self, written, path):
        moved.append(written.table)
        if len(moved) == 4:
            raise OSError("the catalog is away")
        move(self, written, path)

    monkeypatch.setattr(TableStore, "move_table", fail_at_fourth)
    with pytest.raises(OSError):
        jobs.load_bronze(spark, root, f"{scratch}/wh")
    assert {name: spark.table(f"bronze.{name}").inputFiles() for name in SOURCE_TABLES} == before
    failed = TableStore(spark, f"{scratch}/wh").audit().where("status = 'failed'").collect()
    assert [r.error_message for r in failed] == ["OSError: the catalog is away"]
