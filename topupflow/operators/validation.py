"""Field checks and parsing for raw top-up requests, and row constraints for targets.

Requests arrive as text.  Every request gets an answer, so nothing here can
fail a job on bad input: parsing uses ``try_`` functions and regular
expressions and yields NULL, and the checks name the first failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import blank_to_null, parse_day_month_year, parse_plain_decimal

# Longest accepted values, in characters.
MAX_ACCOUNT = 50
MAX_TRANSACTION_ID = 30
MAX_OVERALL_ID = 100


def parse_request_fields(requests: DataFrame) -> DataFrame:
    """Adds ``refill_date`` (midnight, from ``d/M/yyyy``) and ``refill_amount`` (decimal)."""
    return requests.withColumns({
        "refill_date": parse_day_month_year(blank_to_null("refill_date_raw")),
        "refill_amount": parse_plain_decimal(blank_to_null("refill_amount_raw")),
    })


def request_checks() -> list[tuple[str, Column]]:
    """The ten ordered checks as (reason, fails-when); needs the parsed columns.

    An amount too large for the amount column is invalid too, so that it is
    answered and never staged as NULL.
    """
    account = blank_to_null("billing_account")
    date_text = blank_to_null("refill_date_raw")
    amount_text = blank_to_null("refill_amount_raw")
    transaction = blank_to_null("transaction_id")
    overall = blank_to_null("overall_id")
    return [
        ("account_missing", account.isNull()),
        ("account_too_long", F.length(account) > MAX_ACCOUNT),
        ("date_missing", date_text.isNull()),
        ("date_invalid", F.col("refill_date").isNull()),
        ("amount_missing", amount_text.isNull()),
        ("amount_invalid", F.col("refill_amount").isNull()),
        ("transaction_id_missing", transaction.isNull()),
        ("transaction_id_too_long", F.length(transaction) > MAX_TRANSACTION_ID),
        ("overall_id_missing", overall.isNull()),
        ("overall_id_too_long", F.length(overall) > MAX_OVERALL_ID),
    ]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Adds the parsed fields and ``reason``, the first failing check or NULL.

    Written as one ``coalesce`` over ``when`` branches, so each row stops at
    its first failure inside generated code.
    """
    parsed = parse_request_fields(requests)
    reason = F.coalesce(*[F.when(fails, F.lit(name)) for name, fails in request_checks()])
    return parsed.withColumn("reason", reason)


@dataclass(frozen=True)
class Constraint:
    """A rule a target table enforces: rows where ``holds`` (SQL) is not true are refused."""

    name: str
    holds: str

    def column(self) -> Column:
        return F.expr(self.holds)


# The ledger refuses a top-up without a billing account; blanks are accepted.
LEDGER_CONSTRAINTS = (Constraint("billing_account_missing", "billing_account IS NOT NULL"),)


def quarantine_rows(df: DataFrame, constraints=LEDGER_CONSTRAINTS) -> DataFrame:
    """Adds ``accepted`` and ``violation`` (the first broken rule) without dropping rows.

    Refused rows stay in the frame for error logging, so one bad row never
    stops the others.
    """
    violation = F.coalesce(*[F.when(~F.coalesce(c.column(), F.lit(False)), F.lit(c.name))
                             for c in constraints])
    return df.withColumn("violation", violation) \
        .withColumn("accepted", F.col("violation").isNull())
