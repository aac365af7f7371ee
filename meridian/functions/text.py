"""Text cleansing and comparison expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed wherever Catalyst moves the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.settings import UNKNOWN

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and CR stay."""
    return F.trim(_col(c))


def strip_carriage_returns(c: ColumnOrName) -> Column:
    """Remove every CR character."""
    return F.replace(_col(c), F.lit("\r"), F.lit(""))


def fold_key(c: ColumnOrName) -> Column:
    """Comparison form of a text key: trailing spaces dropped, upper-cased.

    The source systems compare text ignoring letter case and trailing spaces,
    so joins, grouping and lookups on text keys go through this form while
    outputs keep the original value.
    """
    return F.upper(F.rtrim(_col(c)))


def map_codes(c: ColumnOrName, mapping: Mapping[str, str],
              normalize: Callable[[Column], Column] | None = None,
              default: ColumnOrName | None = None) -> Column:
    """Decode a coded value through ``mapping`` after ``normalize``.

    Unmatched values, NULL included, give ``default`` (the ``N/A`` label when
    not given; pass a Column to fall through to a computed value).
    """
    value = _col(c)
    key = normalize(value) if normalize else value
    result = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        result = F.when(cond, F.lit(label)) if result is None else result.when(cond, F.lit(label))
    fallback = F.lit(UNKNOWN) if default is None else _col(default)
    return result.otherwise(fallback) if result is not None else fallback


def _trim_upper(c: Column) -> Column:
    return F.upper(F.trim(c))


# Code tables of the source systems: raw code -> business label.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings -> label.
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# ERP country codes -> country name; other values pass through as typed.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def decode_marital_status(c: ColumnOrName) -> Column:
    """``M`` Married, ``S`` Single after trim and upper; anything else N/A."""
    return map_codes(c, MARITAL_STATUS_CODES, _trim_upper)


def decode_gender_code(c: ColumnOrName) -> Column:
    """``M`` Male, ``F`` Female after trim and upper; the word ``Male`` is N/A."""
    return map_codes(c, GENDER_CODES, _trim_upper)


def decode_product_line(c: ColumnOrName) -> Column:
    """Product line letter, compared without trailing spaces and case.

    There is no left trim, so a leading space does not match.
    """
    return map_codes(c, PRODUCT_LINE_CODES, fold_key)


def standardize_gender(c: ColumnOrName) -> Column:
    """ERP gender after CR removal, trim and upper: F/FEMALE, M/MALE, else N/A."""
    return map_codes(c, ERP_GENDER_CODES, lambda v: _trim_upper(strip_carriage_returns(v)))


def standardize_country(c: ColumnOrName) -> Column:
    """Country codes to names; blanks and NULL to N/A; other values as typed.

    Other values lose their CRs but keep spaces and letter case.
    """
    value = strip_carriage_returns(_col(c))
    norm = _trim_upper(value)
    decoded = map_codes(norm, COUNTRY_CODES, default=value)
    return F.when(value.isNull() | (norm == F.lit("")), F.lit(UNKNOWN)).otherwise(decoded)


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """Primary value unless it is the unknown label or NULL, then fallback, then unknown."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))


def over_limit_reason(columns: list[str], limit: int) -> Column:
    """``too_long:<column>`` for the first text column longer than ``limit``
    characters, or NULL when the row fits."""
    reason = None
    for name in columns:
        cond = F.char_length(F.col(name)) > limit
        label = F.lit(f"too_long:{name}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return reason if reason is not None else F.lit(None).cast("string")
