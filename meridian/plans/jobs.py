"""Warehouse jobs: define layers, load bronze and silver, refresh, audit, restore.

A refresh writes fifteen tables (six bronze, six silver, three gold) into a
run folder of its own, appends one audit row per write, and only after the
last write succeeded repoints the catalog names at the run. A failure raises
after being audited and leaves every name on the previous good run; rerunning
the refresh on the same inputs gives the same tables.

Bronze quarantine is a single pass over each source: every row is tagged
with its rejection reason and the write partitions the rows into loaded and
rejected folders, counting both during the write.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.text import over_limit_reason
from meridian.plans import checks, gold, silver
from meridian.settings import TEXT_LIMIT, scratch_path
from meridian.sources.raw import read_raw_tables
from meridian.sources.schemas import (
    GOLD_SCHEMAS,
    RAW_SCHEMAS,
    REJECTS_SCHEMA,
    SILVER_SCHEMAS,
    SOURCE_TABLES,
    string_columns,
)
from meridian.sources.store import LAYERS, TableStore, Written, unsorted_folders

STATUS = "load_status"
REASON = "reject_reason"
CORRUPT = "_corrupt_record"
REJECTS_TABLE = "bronze_rejects"
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
TABLES_PER_RUN = 2 * len(SOURCE_TABLES) + len(GOLD_TABLES)

# What the quarantine adds to a source's columns.
TAG_FIELDS = [T.StructField(REASON, T.StringType()), T.StructField("reject_record", T.StringType()),
              T.StructField(STATUS, T.StringType())]
LOAD_STATS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("rows_rejected", T.LongType())])
SILVER_STATS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType())])
TABLE_COUNTS_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType())])
LAYER_COLUMNS_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType())])
REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("violations", T.LongType()), T.StructField("passed", T.BooleanType())])


class RejectLimitExceeded(RuntimeError):
    """More source rows were rejected than the load allows."""


@dataclass
class RunState:
    """One refresh run: its id, dates, and every table written so far."""

    store: TableStore
    run_id: str
    as_of: date
    loaded_at: datetime
    after_write: Callable[[Written], None] | None = None
    written: list[Written] = field(default_factory=list)

    def write(self, df: DataFrame, layer: str, table: str, **kwargs) -> Written:
        return self.write_all(lambda _: self.store.write(df, self.run_id, layer, table, **kwargs),
                              [table])[0]

    def publish(self) -> None:
        """Publish all tables written so far; a failure is audited."""
        with self.store.recorded_failure(self.run_id, "catalog", "published_names"):
            self.store.publish(self.written)

    def write_all(self, make: Callable[[str], Written], tables) -> list[Written]:
        """Write independent tables as concurrent Spark jobs (the cluster
        schedules their tasks side by side); results keep ``tables`` order.
        The first failure is raised once every started write has ended."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = [pool.submit(make, t) for t in tables]
            outcomes = []
            for f in futures:
                try:
                    outcomes.append(f.result())
                except Exception as exc:
                    outcomes.append(exc)
        for outcome in outcomes:
            if isinstance(outcome, Exception):
                raise outcome
            self.written.append(outcome)
            if self.after_write:
                self.after_write(outcome)
        return outcomes


# --- layers -----------------------------------------------------------------

def check_source_schemas(spark: SparkSession, root: str) -> None:
    """Fail when a source in ``root`` lacks a declared column or types it
    differently (only the files' schemas are read, no rows)."""
    for name in SOURCE_TABLES:
        found = {f.name: f.dataType for f in
                 spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema.fields}
        for f in RAW_SCHEMAS[name].fields:
            if found.get(f.name) != f.dataType:
                raise ValueError(f"{name}.{f.name}: declared {f.dataType.simpleString()}, "
                                 f"found {found.get(f.name)}")


def define_layers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Check the six source schemas in ``root``, then create the three
    namespaces and the twelve typed, empty bronze and silver tables in
    ``warehouse`` (replacing earlier definitions); list their columns."""
    check_source_schemas(spark, root)
    store = TableStore(spark, warehouse or scratch_path(spark, "warehouse"))
    store.ensure_layers()
    rows = []
    for layer, schemas in (("bronze", RAW_SCHEMAS), ("silver", SILVER_SCHEMAS)):
        for name in SOURCE_TABLES:
            store.define_table(layer, name, schemas[name], f"{store.root}/empty/{layer}/{name}")
            for pos, col in enumerate(spark.catalog.listColumns(f"{layer}.{name}"), start=1):
                rows.append((layer, name, pos, col.name, col.dataType))
    return spark.createDataFrame(rows, LAYER_COLUMNS_SCHEMA)


# --- bronze -----------------------------------------------------------------

def tag_rejects(name: str, df: DataFrame) -> DataFrame:
    """Source rows with ``reject_reason`` (``malformed`` for unparseable CSV
    rows, ``too_long:<column>`` for the first over-long text column, NULL for
    rows that load) and ``load_status``."""
    reason = over_limit_reason(string_columns(RAW_SCHEMAS[name]), TEXT_LIMIT)
    if CORRUPT in df.columns:
        reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed")).otherwise(reason)
    columns = [F.col(f.name) for f in RAW_SCHEMAS[name].fields]
    record = F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*columns))) if CORRUPT in df.columns \
        else F.to_json(F.struct(*columns))
    return df.select(
        *columns, reason.alias(REASON),
        F.when(reason.isNull(), F.lit(None)).otherwise(record).alias("reject_record"),
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias(STATUS))


def stage_bronze(run: RunState, sources: dict[str, DataFrame],
                 max_errors: int | None = None) -> list[dict]:
    """Load each source into the run's bronze folder, quarantining rejects,
    then write the run's rejects table. Raises above ``max_errors`` rejects,
    after the rejects are written."""
    spark = run.store.spark

    def load(name: str) -> Written:
        staged = run.store.write(
            tag_rejects(name, sources[name]), run.run_id, "bronze", name,
            partition_by=(STATUS,),
            metrics={"rows": F.count_if(F.col(STATUS) == "loaded"),
                     "rows_read": F.count(F.lit(1))},
            location_suffix=f"{STATUS}=loaded")
        if staged.rows == 0:
            spark.createDataFrame([], RAW_SCHEMAS[name]).write.mode("error").parquet(staged.path)
        staged.schema = RAW_SCHEMAS[name]
        return staged

    stats = []
    with unsorted_folders(spark, 2):  # loaded and rejected rows
        loaded = run.write_all(load, SOURCE_TABLES)
    for staged in loaded:
        read = staged.metrics["rows_read"]
        stats.append({"table_name": staged.table, "rows_read": read,
                      "rows_loaded": staged.rows, "rows_rejected": read - staged.rows})
    rejects = None
    for name in SOURCE_TABLES:
        base = run.store.table_path(run.run_id, "bronze", name)
        part = (spark.read.schema(T.StructType(RAW_SCHEMAS[name].fields + TAG_FIELDS))
                .option("basePath", base).parquet(base)
                .where(F.col(STATUS) == "rejected")
                .select(F.lit(name).alias("table_name"), F.col(REASON).alias("reason"),
                        F.col("reject_record").alias("record")))
        rejects = part if rejects is None else rejects.unionByName(part)
    path = run.store.table_path(run.run_id, "bronze", REJECTS_TABLE)
    with run.store.recorded_failure(run.run_id, "bronze", REJECTS_TABLE):
        rejects.write.mode("error").parquet(path)
        run.written.append(Written("bronze", REJECTS_TABLE, path, REJECTS_SCHEMA, -1))
        total = sum(s["rows_rejected"] for s in stats)
        if max_errors is not None and total > max_errors:
            raise RejectLimitExceeded(f"{total} source rows rejected, at most {max_errors} allowed")
    return stats


# --- silver -----------------------------------------------------------------

def _read(spark: SparkSession, w: Written) -> DataFrame:
    return spark.read.schema(w.schema).parquet(w.path)


def stage_silver(run: RunState, bronze: dict[str, Written]) -> list[dict]:
    """Cleanse the run's bronze tables into its silver folder."""
    spark = run.store.spark
    transforms = {
        "crm_cust_info": lambda d: silver.silver_customers(d, run.loaded_at),
        "crm_prd_info": lambda d: silver.silver_products(d, run.loaded_at),
        "crm_sales_details": lambda d: silver.silver_sales(d, run.loaded_at),
        "erp_cust_az12": lambda d: silver.silver_demographics(d, run.as_of, run.loaded_at),
        "erp_loc_a101": lambda d: silver.silver_locations(d, run.loaded_at),
        "erp_px_cat_g1v2": lambda d: silver.silver_categories(d, run.loaded_at),
    }
    written = run.write_all(
        lambda name: run.store.write(transforms[name](_read(spark, bronze[name])), run.run_id,
                                     "silver", name), SOURCE_TABLES)
    return [{"table_name": w.table, "rows_in": bronze[w.table].rows, "rows_out": w.rows}
            for w in written]


# --- gold -------------------------------------------------------------------

def stage_gold(run: RunState, slv: dict[str, Written]) -> None:
    """Build and store the dimensions, then the fact from the stored
    dimensions, so the fact's keys are the keys the dimensions hold."""
    spark = run.store.spark
    t = {name: _read(spark, w) for name, w in slv.items()}
    builders = {
        "dim_customers": lambda: gold.dim_customers(
            t["crm_cust_info"], t["erp_cust_az12"], t["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(t["crm_prd_info"], t["erp_px_cat_g1v2"]),
    }
    dc, dp = run.write_all(
        lambda name: run.store.write(builders[name](), run.run_id, "gold", name),
        ["dim_customers", "dim_products"])
    run.write(gold.fact_sales(t["crm_sales_details"], _read(spark, dp), _read(spark, dc)),
              "gold", "fact_sales")


# --- refresh ------------------------------------------------------------------

@dataclass
class RefreshResult:
    run_id: str
    written: list[Written]
    bronze_stats: list[dict]
    silver_stats: list[dict]

    def counts(self) -> list[tuple]:
        return [(w.layer, w.table, w.rows) for w in self.written if w.table != REJECTS_TABLE]


def run_refresh(spark: SparkSession, sources: dict[str, DataFrame], warehouse: str,
                as_of: date | None = None, max_errors: int | None = None,
                after_write: Callable[[Written], None] | None = None) -> RefreshResult:
    """Bronze, silver and gold for one run; publish the names at the end."""
    store = TableStore(spark, warehouse)
    run = RunState(store, store.new_run_id(), as_of or date.today(),
                   datetime.now().replace(microsecond=0), after_write)
    bronze_stats = stage_bronze(run, sources, max_errors)
    bronze = {w.table: w for w in run.written if w.layer == "bronze"}
    silver_stats = stage_silver(run, bronze)
    slv = {w.table: w for w in run.written if w.layer == "silver"}
    stage_gold(run, slv)
    run.publish()
    return RefreshResult(run.run_id, list(run.written), bronze_stats, silver_stats)


def refresh_warehouse(spark: SparkSession, root: str, warehouse: str | None = None,
                      as_of: date | None = None, max_errors: int | None = None) -> DataFrame:
    """Take the six raw extracts in ``root`` through bronze and silver to a
    published star schema; one row per published table with its row count."""
    result = run_refresh(spark, read_raw_tables(spark, root).by_name(),
                         warehouse or scratch_path(spark, "warehouse"), as_of, max_errors)
    return spark.createDataFrame(result.counts(), TABLE_COUNTS_SCHEMA)


def csv_to_star_schema(spark: SparkSession, folder: str, warehouse: str | None = None,
                       as_of: date | None = None, max_errors: int | None = None,
                       line_end: str | None = "\r\n") -> DataFrame:
    """Take the six comma-separated extracts in ``folder`` through bronze and
    silver to a published star schema; one row per published table."""
    from meridian.sources.csv import read_csv_extracts

    result = run_refresh(spark, read_csv_extracts(spark, folder, line_end),
                         warehouse or scratch_path(spark, "warehouse"), as_of, max_errors)
    return spark.createDataFrame(result.counts(), TABLE_COUNTS_SCHEMA)


def load_bronze(spark: SparkSession, root: str, warehouse: str | None = None,
                max_errors: int | None = None) -> DataFrame:
    """Load the six raw extracts into bronze with quarantine, publish the
    bronze names and the rejects table; per-source read, loaded and rejected counts."""
    store = TableStore(spark, warehouse or scratch_path(spark, "warehouse"))
    run = RunState(store, store.new_run_id(), date.today(), datetime.now().replace(microsecond=0))
    stats = stage_bronze(run, read_raw_tables(spark, root).by_name(), max_errors)
    run.publish()
    return spark.createDataFrame(
        [(s["table_name"], s["rows_read"], s["rows_loaded"], s["rows_rejected"]) for s in stats],
        LOAD_STATS_SCHEMA)


def bronze_rejects(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The quarantine table of source rows refused by the bronze load."""
    load_bronze(spark, root, warehouse)
    return spark.table(f"bronze.{REJECTS_TABLE}")


def load_silver(spark: SparkSession, root: str, warehouse: str | None = None,
                as_of: date | None = None) -> DataFrame:
    """Load bronze from the extracts, then rebuild and publish the six silver
    tables with one load time and one as_of; rows in and out per table."""
    store = TableStore(spark, warehouse or scratch_path(spark, "warehouse"))
    run = RunState(store, store.new_run_id(), as_of or date.today(),
                   datetime.now().replace(microsecond=0))
    stage_bronze(run, read_raw_tables(spark, root).by_name())
    bronze = {w.table: w for w in run.written if w.layer == "bronze"}
    stats = stage_silver(run, bronze)
    run.publish()
    return spark.createDataFrame([(s["table_name"], s["rows_in"], s["rows_out"]) for s in stats],
                                 SILVER_STATS_SCHEMA)


def load_audit(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The audit rows of one refresh run on the extracts in ``root``."""
    target = warehouse or scratch_path(spark, "warehouse")
    result = run_refresh(spark, read_raw_tables(spark, root).by_name(), target)
    return TableStore(spark, target).audit().where(F.col("run_id") == result.run_id)


# --- restore ------------------------------------------------------------------

def last_good_run(audit: DataFrame) -> str | None:
    """Latest run whose fifteen table writes all succeeded."""
    per_run = audit.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("status") == "succeeded",
                                F.concat_ws(".", "layer", "table_name"))).alias("_ok"),
        F.count_if(F.col("status") == "failed").alias("_failed"),
        F.max("ended_at").alias("_ended"))
    good = per_run.where((F.col("_ok") == TABLES_PER_RUN) & (F.col("_failed") == 0))
    # Run ids are numbered; runs side by side can share a number.
    best = good.orderBy(F.substring_index("run_id", "-", 1).desc(), F.col("_ended").desc()).limit(1).collect()
    return best[0]["run_id"] if best else None


def restore_last_good_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Republish every name from the last fully successful run in the audit.
    Writes no data; fails when no run succeeded."""
    store = TableStore(spark, warehouse)
    run_id = last_good_run(store.audit())
    if run_id is None:
        raise RuntimeError(f"no successful refresh recorded in {store.audit_path}")
    schemas = {"bronze": RAW_SCHEMAS, "silver": SILVER_SCHEMAS, "gold": GOLD_SCHEMAS}
    entries = []
    for layer in LAYERS:
        for name in (GOLD_TABLES if layer == "gold" else SOURCE_TABLES):
            path = store.table_path(run_id, layer, name)
            if layer == "bronze":
                path = f"{path}/{STATUS}=loaded"
            entries.append(Written(layer, name, path, schemas[layer][name], -1))
    entries.append(Written("bronze", REJECTS_TABLE,
                           store.table_path(run_id, "bronze", REJECTS_TABLE), REJECTS_SCHEMA, -1))
    store.publish(entries)
    counts = [(e.layer, e.table, spark.table(f"{e.layer}.{e.table}").count())
              for e in entries if e.table != REJECTS_TABLE]
    return spark.createDataFrame(counts, TABLE_COUNTS_SCHEMA)


def published_counts(spark: SparkSession) -> DataFrame:
    """Row counts read through the fifteen published names."""
    rows = []
    for layer in LAYERS:
        for name in (GOLD_TABLES if layer == "gold" else SOURCE_TABLES):
            rows.append((layer, name, spark.table(f"{layer}.{name}").count()))
    return spark.createDataFrame(rows, TABLE_COUNTS_SCHEMA)


# --- quality report -------------------------------------------------------------

def quality_checks(spark: SparkSession, as_of: date) -> DataFrame:
    """All 22 checks applied to the published silver and gold tables, as one
    plan: each check becomes a one-row count and the counts are unioned, so a
    single action runs every check's stages side by side."""
    counts = None
    for check in checks.CHECKS:
        table = f"{check.layer}.{check.table}"
        one = check.run(spark.table(table), as_of).agg(F.count(F.lit(1)).alias("violations")) \
            .select(F.lit(check.name).alias("check_name"), F.lit(table).alias("table_name"),
                    "violations", (F.col("violations") == 0).alias("passed"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def quality_report(spark: SparkSession, root: str, warehouse: str | None = None,
                   as_of: date | None = None) -> DataFrame:
    """Refresh the warehouse from ``root``, run the 22 checks on that run's
    silver and gold tables, and store the pass/fail report with the run."""
    target = warehouse or scratch_path(spark, "warehouse")
    as_of = as_of or date.today()
    result = run_refresh(spark, read_raw_tables(spark, root).by_name(), target, as_of)
    path = TableStore(spark, target).table_path(result.run_id, "quality", "quality_report")
    quality_checks(spark, as_of).coalesce(1).write.mode("error").parquet(path)
    return spark.read.schema(REPORT_SCHEMA).parquet(path)



# Reference SQL (DuckDB dialect) over the raw tables, for the tests.

def _too_long_sql(name: str) -> str:
    cols = string_columns(RAW_SCHEMAS[name])
    return " or ".join(f"coalesce(length({c}) > {TEXT_LIMIT}, false)" for c in cols) or "false"


LOAD_BRONZE_SQL = " union all ".join(
    f"select '{name}' as table_name, count(*) as rows_read, "
    f"count(*) filter (where not ({_too_long_sql(name)})) as rows_loaded, "
    f"count(*) filter (where {_too_long_sql(name)}) as rows_rejected from {name}"
    for name in SOURCE_TABLES)

# The star schema over the rows that the bronze load accepts.
_ACCEPTED_STAR_SQL = gold.star_schema_sql("".join(
    f"{name} as (select * from main.{name} where not ({_too_long_sql(name)})), "
    for name in SOURCE_TABLES))

_SILVER_NAMES = dict(zip(SOURCE_TABLES, (
    "silver_customers", "silver_products", "silver_sales", "silver_demographics",
    "silver_locations", "silver_categories")))

LOAD_SILVER_SQL = _ACCEPTED_STAR_SQL + " union all ".join(
    f"select '{name}' as table_name, (select count(*) from {name}) as rows_in, "
    f"(select count(*) from {_SILVER_NAMES[name]}) as rows_out"
    for name in SOURCE_TABLES)

REFRESH_WAREHOUSE_SQL = _ACCEPTED_STAR_SQL + " union all ".join(
    [f"select 'bronze' as layer, '{n}' as table_name, count(*) as row_count from {n}"
     for n in SOURCE_TABLES]
    + [f"select 'silver', '{n}', count(*) from {_SILVER_NAMES[n]}" for n in SOURCE_TABLES]
    + [f"select 'gold', '{n}', count(*) from {n}" for n in GOLD_TABLES])
