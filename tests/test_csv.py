"""Reading comma-separated extracts by position and declared type.

The file contents below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from meridian.plans.jobs import tag_rejects
from meridian.sources.csv import read_typed_csv
from meridian.sources.schemas import RAW_SCHEMAS


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


@pytest.mark.parametrize("known", [True, False], ids=["split", "whole"])
@pytest.mark.parametrize("eol", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_line_endings_quotes_and_rejects(spark, scratch, eol, known):
    line_end = eol if known else None
    long_name = "x" * 51
    lines = ["ID,CAT,SUBCAT,MAINTENANCE",
             'AA_01,Bikes,"Road, fast",Yes',
             'AA_02,"Say ""hi""",Sub,"No\r"',
             f"AA_03,{long_name},Sub,Yes",
             "AA_04,,Sub,Yes"]
    path = _write(f"{scratch}/cat.csv", eol.join(lines))  # no final line end
    df = read_typed_csv(spark, path, RAW_SCHEMAS["erp_px_cat_g1v2"], line_end)
    rows = {r.id: r for r in df.collect()}
    assert rows["AA_01"].subcat == "Road, fast"
    assert rows["AA_02"].cat == 'Say "hi"' and rows["AA_02"].maintenance == "No\r"
    assert rows["AA_04"].cat is None and rows["AA_04"].maintenance == "Yes"
    tagged = {r.id: r.reject_reason for r in tag_rejects("erp_px_cat_g1v2", df).collect()}
    assert tagged == {"AA_01": None, "AA_02": None, "AA_03": "too_long:cat", "AA_04": None}


def test_unparseable_rows_are_quarantined_not_dropped(spark, scratch):
    text = ("CID,BDATE,GEN\n"
            "CU1,1980-02-03,M\n"
            "CU2,not-a-date,F\n")
    path = _write(f"{scratch}/demo.csv", text)
    df = read_typed_csv(spark, path, RAW_SCHEMAS["erp_cust_az12"])
    tagged = {r.cid: r.reject_reason for r in tag_rejects("erp_cust_az12", df).collect()}
    assert tagged == {"CU1": None, "CU2": "malformed"}
