"""Retention queries agree with their reference SQL on the sf0.01 tables."""

import pytest

from topupflow.plans import retention as plan
from topupflow.plans import retention_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (plan.apply_retention, sql.RETENTION_ACTIONS_SQL),
    (plan.select_expired_staging, sql.EXPIRED_STAGING_SQL),
    (plan.select_settled_ledger, sql.SETTLED_LEDGER_SQL),
    (plan.reconcile_staging, sql.STAGING_RECONCILIATION_SQL),
    (plan.purge_staging, sql.PURGED_STAGING_SQL),
    (plan.archive_ledger, sql.ARCHIVED_ROWS_SQL),
    (plan.log_retention_errors, sql.RETENTION_ERROR_ROWS_SQL),
    (plan.retention_counts, sql.RETENTION_COUNTS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_dir, query, reference):
    assert_same_rows(query(spark, table_dir), table_dir, reference)
