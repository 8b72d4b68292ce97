"""Column expressions: conforming values, banding, lifecycle flags, dates and intervals.

All helpers return ``pyspark.sql.Column`` objects built from Spark's built-in functions, so they
stay inside whole-stage code generation.
"""

from chronomart.functions.conform import (
    OPEN_END,
    audit_columns,
    band,
    conform_values,
    fill_unknown,
    impute_by_rule,
    is_open,
    open_end_to_null,
)
from chronomart.functions.dates import period_end, period_start, trailing_month_bounds
from chronomart.functions.intervals import intersect_end, intersect_start

__all__ = [
    "OPEN_END",
    "audit_columns",
    "band",
    "conform_values",
    "fill_unknown",
    "impute_by_rule",
    "is_open",
    "open_end_to_null",
    "period_end",
    "period_start",
    "trailing_month_bounds",
    "intersect_start",
    "intersect_end",
]
