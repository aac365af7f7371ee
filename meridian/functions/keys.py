"""Business-key reshaping expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import ColumnOrName, _col


def category_of_product_key(c: ColumnOrName) -> Column:
    """Category id of a composite product key: characters 1-5, ``-`` as ``_``."""
    return F.replace(F.substring(_col(c), 1, 5), F.lit("-"), F.lit("_"))


def product_number_of_key(c: ColumnOrName) -> Column:
    """Product number of a composite product key: character 7 onward."""
    return F.substring(_col(c), 7, 2 ** 31 - 1)


def strip_key_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    value = _col(c)
    return F.when(F.upper(value).startswith(prefix.upper()),
                  F.substring(value, len(prefix) + 1, 2 ** 31 - 1)).otherwise(value)


def strip_key_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))
