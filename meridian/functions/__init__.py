"""Column expressions: cleansing rules, key folding, dates and money repairs."""

from meridian.functions.dates import completed_years, month_start, null_future_date, parse_int_date
from meridian.functions.keys import (
    category_of_product_key,
    product_number_of_key,
    strip_key_prefix,
    strip_key_separator,
)
from meridian.functions.money import line_total, repair_amount, repair_price
from meridian.functions.text import (
    decode_gender_code,
    decode_marital_status,
    decode_product_line,
    fold_key,
    map_codes,
    over_limit_reason,
    prefer_source,
    standardize_country,
    standardize_gender,
    strip_carriage_returns,
    trim_spaces,
)

__all__ = [
    "category_of_product_key", "completed_years", "decode_gender_code", "decode_marital_status",
    "decode_product_line", "fold_key", "line_total", "map_codes", "month_start",
    "null_future_date", "over_limit_reason", "parse_int_date", "prefer_source",
    "product_number_of_key", "repair_amount", "repair_price", "standardize_country",
    "standardize_gender", "strip_carriage_returns", "strip_key_prefix", "strip_key_separator",
    "trim_spaces",
]
