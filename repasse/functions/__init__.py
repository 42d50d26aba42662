"""Column expressions shared by the operators."""

from repasse.functions.amounts import AMOUNT_TYPE, decimal_comma_to_point, mean_amount, to_money
from repasse.functions.periods import (
    is_valid_period,
    period_index,
    period_month,
    period_start_utc,
    period_year,
    utc_day,
)

__all__ = [
    "AMOUNT_TYPE",
    "decimal_comma_to_point",
    "is_valid_period",
    "mean_amount",
    "period_index",
    "period_month",
    "period_start_utc",
    "period_year",
    "to_money",
    "utc_day",
]
