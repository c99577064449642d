"""Column-level helpers shared by the operators: text cleaning, periods, numbering."""

from tradeledger.functions.dates import month_start, period, ts
from tradeledger.functions.numbering import consecutive_numbers
from tradeledger.functions.text import (
    clean_text,
    contains_ci_ai,
    name_key,
    normalise_part_number,
)

__all__ = [
    "clean_text", "contains_ci_ai", "name_key", "normalise_part_number",
    "month_start", "period", "ts", "consecutive_numbers",
]
