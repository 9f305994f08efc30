"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from topupflow.sources.schemas import AMOUNT

# Date masks: a saved invoice date, a report timestamp, and a file-name stamp.
DAY_MASK = "dd/MM/yyyy"
REPORT_TIMESTAMP_MASK = "dd/MM/yyyy HH:mm:ss"
FILE_STAMP_MASK = "yyyyMMddHHmmss"

# Text layouts accepted by intake: day/month/year with one- or two-digit day and
# month and a four-digit year; a plain decimal with an optional leading minus.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text counts as missing; a space does not, and nothing is trimmed."""
    return F.nullif(col(c), F.lit(""))


def ts_literal(value: datetime) -> Column:
    """A zoneless timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def parse_day_month_year(c: str | Column) -> Column:
    """Midnight of a ``d/M/yyyy`` date, or NULL for any other text or an impossible date."""
    text = col(c)
    parsed = F.try_to_date(text, "d/M/yyyy")
    return F.when(text.rlike(DAY_MONTH_YEAR_PATTERN), parsed).cast("timestamp_ntz")


def parse_plain_decimal(c: str | Column) -> Column:
    """The decimal value of ``-?digits(.digits)?`` text, else NULL."""
    text = col(c)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(AMOUNT))


def shift_months(day: date, months: int) -> date:
    """``day`` moved by ``months``, a month end mapping to a month end.

    30 April minus one month is 31 March; 31 May minus three months is the
    last day of February.  Other days keep their number, clipped to the
    length of the target month.
    """
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    is_month_end = day.day == calendar.monthrange(day.year, day.month)[1]
    return date(year, month, last if is_month_end else min(day.day, last))


def retention_cutoff(as_of: datetime, months: int) -> date:
    """The last creation day that counts as old: ``as_of``'s day minus ``months``."""
    return shift_months(as_of.date(), -months)


def created_on_or_before(c: str | Column, last_day: date) -> Column:
    """Whether a timestamp falls on or before ``last_day``, whatever its time.

    Written as a plain range on the raw column so Parquet can skip row groups.
    """
    upper = datetime.combine(last_day + timedelta(days=1), datetime.min.time())
    return col(c) < ts_literal(upper)


def month_of(c: str | Column) -> Column:
    """First day of the calendar month, as a date (``trunc`` keeps zoneless values zoneless)."""
    return F.trunc(col(c), "month")


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL."""
    return ~a.eqNullSafe(b)


def key_text(prefix: str, value: str | Column) -> Column:
    """``prefix`` followed by the value as text, or by nothing when it is NULL."""
    return F.concat(F.lit(prefix), F.coalesce(col(value).cast("string"), F.lit("")))


def any_true(*conditions: Column) -> Column:
    """OR of the conditions where NULL counts as false, so the result is never NULL."""
    out = F.lit(False)
    for cond in conditions:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def program_token(program: str | Column) -> Column:
    """The program part of a report name.

    With ``a`` the position of the first underscore and ``b`` the first
    underscore at or after position 6 (0 when absent), the token is the
    ``b - a - 1`` characters from position 5, or empty when that length is
    below one.  ``XTU_TOPUP_PKG`` gives ``TOPUP``; a schema-prefixed name
    such as ``APPS.XTU_TOPUP_PKG`` gives an empty token.
    """
    p = col(program)
    a = F.locate("_", p, 1)
    b = F.locate("_", p, 6)
    length = b - a - 1
    return F.when(length >= 1, p.substr(F.lit(5), length)).otherwise(F.lit(""))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)
