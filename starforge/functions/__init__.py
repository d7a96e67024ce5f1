"""Column expressions for cleansing and standardising raw CRM/ERP values.

Every function takes and returns :class:`pyspark.sql.Column` and is built
from Spark built-ins only, so rules stay inside whole-stage code generation.
"""

from starforge.functions.text import code, key, trim_spaces, strip_prefix, strip_chars, untrimmed
from starforge.functions.decode import (
    decode, decode_marital_status, decode_gender_code, decode_product_line,
    normalize_gender_text, normalize_country, prefer_source,
)
from starforge.functions.dates import (
    parse_int_date, int_date_is_malformed, timestamp_to_date, null_future_date,
    month_start, whole_years_between,
)
from starforge.functions.measures import (
    repair_sales_amount, repair_unit_price, default_missing_cost, sales_inconsistent,
)
from starforge.functions.keys import derive_category_id, derive_product_number

__all__ = [
    "code", "key", "trim_spaces", "strip_prefix", "strip_chars", "untrimmed",
    "decode", "decode_marital_status", "decode_gender_code", "decode_product_line",
    "normalize_gender_text", "normalize_country", "prefer_source",
    "parse_int_date", "int_date_is_malformed", "timestamp_to_date", "null_future_date",
    "month_start", "whole_years_between",
    "repair_sales_amount", "repair_unit_price", "default_missing_cost", "sales_inconsistent",
    "derive_category_id", "derive_product_number",
]
