"""Column functions and small operators on hand-built rows.

All input rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from meridian.functions import (
    category_of_product_key,
    decode_gender_code,
    decode_marital_status,
    decode_product_line,
    null_future_date,
    parse_int_date,
    prefer_source,
    product_number_of_key,
    repair_amount,
    repair_price,
    standardize_country,
    standardize_gender,
    strip_key_prefix,
    strip_key_separator,
)
from meridian.operators.dedup import dedup_latest
from meridian.operators.history import derive_validity
from meridian.plans import checks


def _one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


# raw amount, quantity, raw price -> amount, price, reported by the arithmetic check
REPAIR_CASES = [
    (20, 2, 10, 20, 10, False),
    (None, 2, 10, 20, 10, False),
    (0, 2, 10, 20, 10, False),
    (-20, 2, 10, 20, 10, False),
    (25, 2, 10, 20, 10, False),
    (20, 2, None, 20, 10, False),
    (20, 2, -10, 20, 10, False),
    (20, None, 10, 20, 10, False),
    (30, 2, -10, 20, 15, True),
    (20, 2, 0, 0, 10, True),
    (7, 2, None, 7, 3, True),
    (-7, 2, None, None, -3, True),
    (None, 2, -10, 20, None, True),
    (None, 2, None, None, None, True),
    (20, 0, None, 20, None, True),
    (20, 0, 10, 0, 10, True),
]


def test_amount_and_price_repair_truth_table(spark):
    df = spark.createDataFrame([c[:3] for c in REPAIR_CASES],
                               "sls_sales int, sls_quantity int, sls_price int")
    repaired = df.select(
        F.lit("SO1").alias("sls_ord_num"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"))
    rows = repaired.collect()
    assert [(r.sls_sales, r.sls_price) for r in rows] == [(c[3], c[4]) for c in REPAIR_CASES]
    flagged = checks.sales_arithmetic(repaired).count()
    assert flagged == sum(1 for c in REPAIR_CASES if c[5])


def test_repair_never_overflows(spark):
    df = spark.createDataFrame([(None, 2_000_000, 5_000)],
                               "sls_sales int, sls_quantity int, sls_price int")
    row = df.select(repair_amount("sls_sales", "sls_quantity", "sls_price")).first()
    assert row[0] is None


def test_marital_and_gender_codes(spark):
    assert _one_column(spark, [" m ", "S", "", "Married", None], decode_marital_status) == \
        ["Married", "Single", "N/A", "N/A", "N/A"]
    assert _one_column(spark, ["f", "Male", "M\r", None], decode_gender_code) == \
        ["Female", "N/A", "N/A", "N/A"]


def test_product_line_ignores_trailing_spaces_and_case_only(spark):
    assert _one_column(spark, ["R", "r ", " R", None, "S", "t"], decode_product_line) == \
        ["Road", "Road", "N/A", "N/A", "Other Sales", "Touring"]


def test_erp_gender_and_country(spark):
    assert _one_column(spark, [" female\r", "m", "\r", None, "MALE "], standardize_gender) == \
        ["Female", "Male", "N/A", "N/A", "Male"]
    assert _one_column(spark, [" usa\r", "de", " ", "\r", " Peru\r", None, "UK"],
                       standardize_country) == \
        ["United States", "Germany", "N/A", "N/A", " Peru", "N/A", "UK"]


def test_composite_key_split(spark):
    assert _one_column(spark, ["AA-BB-X-1", "AA-B", None], category_of_product_key) == \
        ["AA_BB", "AA_B", None]
    assert _one_column(spark, ["AA-BB-X-1", "AA-B", None], product_number_of_key) == \
        ["X-1", "", None]


def test_integer_dates(spark):
    values = [20240229, 0, 2023011, 202301011, None, 20230230, -2023011, 20251301]
    assert _one_column(spark, values, parse_int_date, "int") == \
        [date(2024, 2, 29), None, None, None, None, None, None, None]


def test_key_prefix_and_separator(spark):
    assert _one_column(spark, ["NASCU1", "nasCU1", "CU1", "NASNAS1"], strip_key_prefix) == \
        ["CU1", "CU1", "CU1", "NAS1"]
    assert _one_column(spark, ["C-U-1"], strip_key_separator) == ["CU1"]


def test_future_dates_nulled_without_lower_bound(spark):
    as_of = date(2026, 1, 1)
    got = _one_column(spark, [as_of, date(1900, 1, 1), date(2026, 1, 2)],
                      lambda c: null_future_date(c, as_of), "date")
    assert got == [as_of, date(1900, 1, 1), None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), (None, "Female"),
                                ("N/A", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == \
        ["Male", "Female", "Female", "N/A"]


def test_dedup_keeps_latest_and_undated(spark):
    df = spark.createDataFrame(
        [(1, "jan", date(2020, 1, 1)), (1, "mar", date(2020, 3, 1)), (1, "none", None),
         (2, "only", None)], "id int, tag string, d date")
    kept = dedup_latest(df, ["id"], [F.col("d").desc_nulls_last()])
    assert sorted((r.id, r.tag) for r in kept.collect()) == [(1, "mar"), (2, "only")]


def test_validity_from_next_start(spark):
    df = spark.createDataFrame(
        [("K", 1, date(2020, 1, 1)), ("K", 2, date(2020, 3, 1)),
         ("Q", 3, date(2021, 1, 1)), ("Q", 4, date(2021, 1, 1))],
        "k string, id int, start date")
    out = derive_validity(df, [F.col("k")], [F.col("start"), F.col("id")], "start", "end")
    got = {r.id: r.end for r in out.collect()}
    assert got == {1: date(2020, 2, 29), 2: None, 3: date(2020, 12, 31), 4: None}


@pytest.mark.parametrize("value, expected", [("USA", True), (" ", True), ("us ", True),
                                             (" usa", False), ("US\r", False)])
def test_country_check_groups_case_and_trailing_spaces(spark, value, expected):
    df = spark.createDataFrame([(value,)], "cntry string")
    assert (checks.country_standardized(df).count() == 1) == expected
