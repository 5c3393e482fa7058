"""Column expressions shared by the jobs; all of them are native Spark SQL."""

from dealscope.functions.arithmetic import clamped_days, elapsed_days, elapsed_days_exact, ratio2
from dealscope.functions.calendar import (
    sunday_after,
    sunday_on_or_after,
    sunday_on_or_before,
    us_week_number,
)
from dealscope.functions.text import blank_to_null, clean_code, contract_status, stage_label

__all__ = [
    "blank_to_null",
    "clamped_days",
    "clean_code",
    "contract_status",
    "elapsed_days",
    "elapsed_days_exact",
    "ratio2",
    "stage_label",
    "sunday_after",
    "sunday_on_or_after",
    "sunday_on_or_before",
    "us_week_number",
]
