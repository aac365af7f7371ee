"""Comma-separated extracts: typed reading and the bronze load from files.

Each extract has a header line that is skipped, not matched: columns bind by
position to the declared schema (``enforceSchema``). Empty fields read as
NULL. Rows that do not parse into the declared types are kept whole in
``_corrupt_record`` and quarantined by the load instead of being dropped.

With a known line end a file is split among tasks, and a lone carriage return
inside a value stays there. Files whose quoted values hold line ends themselves
need ``line_end=None``; each is then read in one task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meridian.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES

CORRUPT = "_corrupt_record"

# File names of the six extracts, below the extract folder.
EXTRACT_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   line_end: str | None = None) -> DataFrame:
    """A CSV extract with the declared ``schema`` plus ``_corrupt_record``."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    lines = {"multiLine": True} if line_end is None else {"lineSep": line_end}
    return (spark.read.schema(with_corrupt).options(**lines)
            .option("header", True).option("enforceSchema", True)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("quote", '"').option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def read_csv_extracts(spark: SparkSession, folder: str,
                      line_end: str | None = "\r\n") -> dict[str, DataFrame]:
    return {name: read_typed_csv(spark, f"{folder.rstrip('/')}/{EXTRACT_FILES[name]}",
                                 RAW_SCHEMAS[name], line_end) for name in SOURCE_TABLES}


def load_csv_extracts(spark: SparkSession, folder: str, warehouse: str,
                      max_errors: int | None = None, line_end: str | None = "\r\n") -> DataFrame:
    """Load the six CSV extracts in ``folder`` into bronze with quarantine
    (over-long and malformed rows) and publish the bronze names; per-source
    read, loaded and rejected counts."""
    from meridian.plans import jobs
    from meridian.sources.store import TableStore

    store = TableStore(spark, warehouse)
    run = jobs.RunState(store, store.new_run_id(), date.today(), datetime.now().replace(microsecond=0))
    stats = jobs.stage_bronze(run, read_csv_extracts(spark, folder, line_end), max_errors)
    run.publish()
    return spark.createDataFrame(
        [(s["table_name"], s["rows_read"], s["rows_loaded"], s["rows_rejected"]) for s in stats],
        jobs.LOAD_STATS_SCHEMA)
