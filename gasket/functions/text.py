"""Text cleaning and typing of form fields.

Every landing field arrives as text, so each cast here yields NULL instead of
failing when the text does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: an optional minus sign and digits.
INTEGER_PATTERN = r"^-?\d+\z"
# Price text: digits with an optional point and at most two decimals.
PRICE_PATTERN = r"^\d+(\.\d{0,2})?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def non_empty(col: Column | str) -> Column:
    c = _c(col)
    return c.isNotNull() & (F.length(c) > 0)


def is_yes(col: Column | str) -> Column:
    """True exactly for ``Yes``; any other text or NULL is false."""
    return _c(col).eqNullSafe("Yes")


def integer_text(col: Column | str) -> Column:
    """Integer text as a long; NULL when it is not an integer or overflows."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def is_price_text(col: Column | str) -> Column:
    return _c(col).rlike(PRICE_PATTERN)


def price_decimal(col: Column | str) -> Column:
    """Price text as ``decimal(12,2)``; NULL for ``1,250.00``, ``n/a`` or ``''``."""
    c = _c(col)
    return F.when(is_price_text(c), c.try_cast("decimal(12,2)"))


def tag_set(col: Column | str) -> Column:
    """Complaint tags joined by ``', '`` as a distinct, sorted array.

    Empty text gives ``['']``, as splitting an empty string does; NULL stays NULL.
    """
    return F.array_sort(F.array_distinct(F.split(_c(col), ", ")))
