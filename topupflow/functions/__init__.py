"""Column expressions and join helpers shared by the operators."""

from topupflow.functions.columns import (DAY_MASK, FILE_STAMP_MASK, REPORT_TIMESTAMP_MASK, any_true,
                                         blank_to_null, created_on_or_before, date_literal,
                                         hours_between, key_text, month_of, null_safe_differs,
                                         parse_day_month_year, parse_plain_decimal, program_token,
                                         retention_cutoff, shift_months, ts_literal)
from topupflow.functions.sizing import broadcast_if_small, join_to_keys, written

__all__ = ["DAY_MASK", "FILE_STAMP_MASK", "REPORT_TIMESTAMP_MASK", "any_true", "blank_to_null",
           "broadcast_if_small", "created_on_or_before", "date_literal",
           "hours_between", "join_to_keys", "key_text", "month_of", "null_safe_differs",
           "parse_day_month_year", "parse_plain_decimal", "program_token", "retention_cutoff",
           "shift_months", "ts_literal", "written"]
