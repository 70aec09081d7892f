"""Reusable DataFrame operators composed from Spark's built-in relational operations."""

from tallyspark.operators.ranking import top_k, best_per_group, first_per_group, number_within
from tallyspark.operators.joins import asof_first, interval_label
from tallyspark.operators.windows import (
    moving_average, weighted_moving_average, exponential_moving_average, running_total,
)
from tallyspark.operators.quantiles import exact_percentiles, few_value_percentiles
from tallyspark.operators.quality import duplicate_report, key_matches, regex_clean, summary_statistics, value_shapes

__all__ = [
    "top_k", "best_per_group", "first_per_group", "number_within",
    "asof_first", "interval_label",
    "moving_average", "weighted_moving_average", "exponential_moving_average", "running_total",
    "exact_percentiles", "few_value_percentiles",
    "duplicate_report", "key_matches", "regex_clean", "summary_statistics", "value_shapes",
]
