"""Exact operational reports agree with their reference SQL on the sf0.01 tables."""

import pytest

from topupflow.plans import analytics as plan
from topupflow.plans import analytics_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (plan.settlement_status_by_month, sql.SETTLEMENT_BY_MONTH_SQL),
    (plan.account_refill_summary, sql.ACCOUNT_SUMMARY_SQL),
    (plan.promotion_latency_by_month, sql.PROMOTION_LATENCY_SQL),
    (plan.staged_amount_by_day, sql.STAGED_AMOUNT_BY_DAY_SQL),
    (plan.gl_period_summary, sql.GL_PERIOD_SUMMARY_SQL),
    (plan.late_refill_requests, sql.LATE_REFILLS_SQL),
    (plan.duplicate_payload_conflicts, sql.PAYLOAD_CONFLICTS_SQL),
    (plan.hot_accounts_top_k, sql.HOT_ACCOUNTS_SQL),
    (plan.staging_duplicate_transactions, sql.STAGING_DUPLICATES_SQL),
    (plan.ledger_duplicate_transactions, sql.LEDGER_DUPLICATES_SQL),
    (plan.staging_ledger_reconciliation, sql.STAGING_LEDGER_FINDINGS_SQL),
    (plan.pending_backlog_age, sql.PENDING_BACKLOG_SQL),
    (plan.archive_ledger_overlap, sql.ARCHIVE_OVERLAP_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_dir, query, reference):
    assert_same_rows(query(spark, table_dir), table_dir, reference)
