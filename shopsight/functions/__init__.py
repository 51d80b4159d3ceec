"""Column expressions shared by the analyses."""

from shopsight.functions.dates import (
    cohort_index,
    elapsed_days,
    invoice_period,
    month_label,
    month_start,
    timestamp_ntz,
)
from shopsight.functions.numeric import (
    line_total,
    log_guard_reasons,
    round_half_even,
    starts_with_c,
)

__all__ = [
    "cohort_index",
    "elapsed_days",
    "invoice_period",
    "line_total",
    "log_guard_reasons",
    "month_label",
    "month_start",
    "round_half_even",
    "starts_with_c",
    "timestamp_ntz",
]
