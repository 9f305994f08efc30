"""Promotion queries agree with their reference SQL on the sf0.01 tables."""

import pytest

from topupflow.plans import promotion as plan
from topupflow.plans import promotion_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (plan.promote_staging, sql.PROMOTION_OUTCOMES_SQL),
    (plan.select_pending, sql.PENDING_ROWS_SQL),
    (plan.flag_ledger_duplicates, sql.LEDGER_DUPLICATE_FLAGS_SQL),
    (plan.ledger_constraint_check, sql.LEDGER_CONSTRAINT_SQL),
    (plan.append_ledger, sql.APPENDED_LEDGER_ROWS_SQL),
    (plan.update_staging_status, sql.PROMOTED_STAGING_STATUS_SQL),
    (plan.log_promotion_errors, sql.PROMOTION_ERROR_ROWS_SQL),
    (plan.reset_errors_query, sql.CLEARED_ERROR_LOG_SQL),
    (plan.promotion_counts, sql.PROMOTION_COUNTS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_dir, query, reference):
    assert_same_rows(query(spark, table_dir), table_dir, reference)
