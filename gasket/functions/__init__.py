"""Column expressions shared by the operators (all built-in Spark functions)."""

from gasket.functions.dates import (date_key, month_bounds, previous_month,
                                    strict_date, minute_timestamp)
from gasket.functions.text import (tag_set, is_yes, integer_text,
                                   price_decimal, is_price_text, non_empty)

__all__ = [
    "date_key", "month_bounds", "previous_month", "strict_date", "minute_timestamp",
    "tag_set", "is_yes", "integer_text", "price_decimal",
    "is_price_text", "non_empty",
]
