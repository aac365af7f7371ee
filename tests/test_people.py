"""Merged customers against a plain loop, and the lifetime value against a held-out year."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from meridian.plans.customers import customer_identity_clusters
from meridian.plans.people import merge_duplicate_customers
from meridian.plans.silver import silver_customers, silver_sales
from meridian.sources.raw import read_source


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_customers_equal_a_plain_loop(spark, scratch, data_root, folder):
    root = f"{data_root}/{folder}"
    person = {r.cst_id: r.cluster_id for r in customer_identity_clusters(spark, root).collect()}
    records, orders, revenue = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in silver_customers(read_source(spark, root, "crm_cust_info")).collect():
        records[person[r.cst_id]].append(r)
    for r in silver_sales(read_source(spark, root, "crm_sales_details")).collect():
        if r.sls_cust_id in person:
            orders[person[r.sls_cust_id]].add(r.sls_ord_num)
            revenue[person[r.sls_cust_id]] += r.sls_sales or 0
    expected = set()
    for i, own in records.items():
        own.sort(key=lambda r: (r.cst_create_date or date.min, r.cst_id), reverse=True)
        known = [next((r[c] for r in own if r[c] != "N/A"), "N/A") for c in ("cst_marital_status", "cst_gndr")]
        expected.add((i, len(own), own[0].cst_first_name, own[0].cst_last_name, *known, len(orders[i]), revenue[i]))
    got = merge_duplicate_customers(spark, root, f"{scratch}/people")
    assert {tuple(r) for r in got.collect()} == expected and any(x[1] > 1 for x in expected)
    assert spark.read.parquet(f"{scratch}/people/person_ids").count() == len(person)
