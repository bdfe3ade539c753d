"""Column-level building blocks: text parsing and regime labelling."""

from keelson.functions.regimes import PRODUCTION_REGIMES, Regimes
from keelson.functions.text import (
    drop_final_cr,
    finite_number,
    first_fields,
    month_index,
    period_first_day,
    period_month,
    period_year,
    strict_date,
    trim_space,
    utc_iso,
)

__all__ = [
    "PRODUCTION_REGIMES",
    "Regimes",
    "first_fields",
    "drop_final_cr",
    "finite_number",
    "month_index",
    "period_first_day",
    "period_month",
    "period_year",
    "strict_date",
    "trim_space",
    "utc_iso",
]
