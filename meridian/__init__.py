"""meridian: a Spark-native sales warehouse.

Turns raw CRM and ERP extracts (customers, product versions, sales lines,
demographics, locations and a category lookup) into a cleansed silver layer
and a gold star schema of two dimensions and one fact, runs data-quality
checks that return offending rows, and answers sales analytics on top.

Layout:

* ``meridian.functions``  column expressions (cleansing rules, key folding)
* ``meridian.operators``  reusable DataFrame operators (dedup, history,
  dense surrogate keys, lookups, quality rules, profiling)
* ``meridian.sources``    schemas, raw readers, CSV ingest and the table store
* ``meridian.plans``      the sales model: silver, gold, checks, analytics,
  warehouse jobs and incremental merges
* ``meridian.streaming``  Structured Streaming ingest and aggregates
"""

from meridian.settings import DEFAULT_AS_OF, TEXT_LIMIT

__all__ = ["DEFAULT_AS_OF", "TEXT_LIMIT"]
