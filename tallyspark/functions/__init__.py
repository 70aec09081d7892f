"""Column expressions shared by the analyses. All are built-in Spark expressions, so they run
inside whole-stage code generation; none evaluates Python per row."""

from tallyspark.functions.numeric import pct, rounded_ratio, rounded_units, round_half_up, money, sql_pct, sql_ratio
from tallyspark.functions.text import missing_as_null, id_list, leading_decimal, leading_integer, text_shape
from tallyspark.functions.calendar import month_start, weekday_name, weekday_sunday_zero

__all__ = [
    "pct", "rounded_ratio", "rounded_units", "round_half_up", "money", "sql_pct", "sql_ratio",
    "missing_as_null", "id_list", "leading_decimal", "leading_integer", "text_shape",
    "month_start", "weekday_name", "weekday_sunday_zero",
]
