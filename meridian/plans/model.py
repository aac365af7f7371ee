"""The warehouse model over one set of raw extracts.

``Warehouse`` builds the silver tables lazily and the two dimensions once
(their keys are frozen in the checkpoint folder), so every report computed
from one instance sees the same surrogate keys.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meridian.plans import gold, silver
from meridian.settings import DEFAULT_AS_OF
from meridian.sources.raw import RawTables, read_raw_tables


class Warehouse:
    """Silver and gold tables derived from ``raw`` with one ``as_of`` date."""

    def __init__(self, raw: RawTables, as_of: date = DEFAULT_AS_OF,
                 loaded_at: datetime | None = None):
        self.raw = raw
        self.as_of = as_of
        self.loaded_at = loaded_at or datetime.now().replace(microsecond=0)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> "Warehouse":
        return cls(read_raw_tables(spark, root), as_of)

    # silver
    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw.customers, self.loaded_at)

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.raw.products, self.loaded_at)

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.raw.sales, self.loaded_at)

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.raw.demographics, self.as_of, self.loaded_at)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.raw.locations, self.loaded_at)

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.raw.categories, self.loaded_at)

    # gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_products, self.dim_customers)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {"crm_cust_info": self.customers, "crm_prd_info": self.products,
                "crm_sales_details": self.sales, "erp_cust_az12": self.demographics,
                "erp_loc_a101": self.locations, "erp_px_cat_g1v2": self.categories}
