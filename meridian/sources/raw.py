"""Readers for the six raw extracts stored as Parquet, one file or folder each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meridian.sources.schemas import RAW_SCHEMAS, SIDE_SCHEMAS, SOURCE_TABLES


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One CRM or ERP extract with its declared schema (``{root}/{name}.parquet``)."""
    schema = (RAW_SCHEMAS | SIDE_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The six source extracts as lazily read DataFrames."""

    customers: DataFrame       # crm_cust_info
    products: DataFrame        # crm_prd_info
    sales: DataFrame           # crm_sales_details
    demographics: DataFrame    # erp_cust_az12
    locations: DataFrame       # erp_loc_a101
    categories: DataFrame      # erp_px_cat_g1v2

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(SOURCE_TABLES, (self.customers, self.products, self.sales,
                                        self.demographics, self.locations, self.categories)))

    @classmethod
    def from_mapping(cls, tables: dict[str, DataFrame]) -> "RawTables":
        return cls(*(tables[name] for name in SOURCE_TABLES))


def read_raw_tables(spark: SparkSession, root: str) -> RawTables:
    return RawTables.from_mapping({name: read_source(spark, root, name) for name in SOURCE_TABLES})
