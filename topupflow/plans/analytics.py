"""Entry points for the operational reports, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupflow.operators import analytics as ops
from topupflow.plans.promotion import DEFAULT_AS_OF
from topupflow.sources import Tables

# Defaults of the parameterised reports.
LATE_REFILL_MIN_DAYS = 30
HOT_ACCOUNTS_K = 20


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables.from_dir(spark, base_dir)


def settlement_status_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ops.settlement_status_by_month(t.df("topup_ledger"), t.df("topup_archive"))


def account_refill_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ops.account_refill_summary(t.df("topup_ledger"), t.df("topup_archive"))


def approx_distinct_accounts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_distinct_accounts_by_day(_t(spark, base_dir).df("topup_requests"))


def approx_refill_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_refill_lag_quantiles(_t(spark, base_dir).df("topup_requests"))


def promotion_latency_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ops.promotion_latency_by_month(t.df("topup_staging"), t.df("topup_ledger"))


def staged_amount_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.staged_amount_by_day(_t(spark, base_dir).df("topup_staging"))


def gl_period_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.gl_period_summary(_t(spark, base_dir).df("topup_ledger"))


def late_refill_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.late_refill_requests(_t(spark, base_dir).df("topup_requests"), LATE_REFILL_MIN_DAYS)


def duplicate_payload_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ops.duplicate_payload_conflicts(t.df("topup_requests"), t.df("topup_staging"))


def hot_accounts_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.hot_accounts_top_k(_t(spark, base_dir).df("topup_requests"), HOT_ACCOUNTS_K)


def staging_duplicate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.staging_duplicate_transactions(_t(spark, base_dir).df("topup_staging"))


def ledger_duplicate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.ledger_duplicate_transactions(_t(spark, base_dir).df("topup_ledger"))


def staging_ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ops.staging_ledger_reconciliation(t.df("topup_staging"), t.df("topup_ledger"),
                                             t.df("topup_archive"))


def pending_backlog_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.pending_backlog_age(_t(spark, base_dir).df("topup_staging"), DEFAULT_AS_OF)


def archive_ledger_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ops.archive_ledger_overlap(t.df("topup_ledger"), t.df("topup_archive"))


def promotion_retry_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ops.promotion_retry_backlog(t.df("topup_staging"), t.df("error_log"))


def open_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ops.open_rejections(t.df("topup_requests"), t.df("topup_staging"), t.df("topup_ledger"),
                               t.df("topup_archive"))
