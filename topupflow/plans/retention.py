"""Retention job and its monthly catch-up.

``run_retention`` checks both month counts before touching anything, clears
the program's earlier retention errors, reconciles staging against the
ledger as given, then appends to the archive before removing from the
ledger.  Only months that lose a row are written again, to a new location.
"""

from __future__ import annotations

import calendar
import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.context import RETENTION_PROCEDURE, RunContext
from topupflow.functions import ts_literal
from topupflow.operators import retention as ops
from topupflow.operators.errors import reset_errors
from topupflow.plans.promotion import run_promotion
from topupflow.sources import STORED_MONTH, Tables, months_touched, new_run_dir, scan_table, write_table
from topupflow.sources.schemas import ARCHIVE, STAGING

log = logging.getLogger(__name__)

# Default run: last evening of December 2025; staging rows go after 12
# months, settled ledger rows after 18.
DEFAULT_AS_OF = datetime(2025, 12, 31, 23, 0, 0)
DEFAULT_CONTEXT = RunContext(as_of=DEFAULT_AS_OF, user_id=1, request_id=100)
DEFAULT_STAGING_MONTHS = 12
DEFAULT_LEDGER_MONTHS = 18

# Default catch-up: the runs of October to December 2025.
DEFAULT_FIRST_MONTH = date(2025, 10, 1)
DEFAULT_LAST_MONTH = date(2025, 12, 1)

# Default repair of orphans: mid-January 2026, after the year-end runs have reported them.
DEFAULT_REPAIR_CONTEXT = DEFAULT_CONTEXT.at(datetime(2026, 1, 15, 12, 0, 0))

RETENTION_TABLES = ["topup_staging", "topup_ledger", "topup_archive", "error_log"]
ACTION_COLUMNS = ["table_name", "id_record", "action"]


@dataclass
class RetentionRun:
    return_code: int                      # 0 success, 1 missing month count, 2 failure
    actions: DataFrame | None = None
    tables: Tables | None = None
    out_dir: str = ""
    counts: dict = field(default_factory=dict)
    message: str = ""


def run_retention(tables: Tables, ctx: RunContext = DEFAULT_CONTEXT,
                  staging_months: int | None = DEFAULT_STAGING_MONTHS,
                  ledger_months: int | None = DEFAULT_LEDGER_MONTHS,
                  out_dir: str | None = None) -> RetentionRun:
    if staging_months is None or ledger_months is None:
        return RetentionRun(1, tables=tables, message="both month counts are required")
    if ledger_months < staging_months:
        log.warning("ledger rows kept %s months, staging %s: staging rows whose ledger row is "
                    "archived first will be reported as orphans", ledger_months, staging_months)
    spark = tables.spark
    out_dir = out_dir or new_run_dir(spark, "apply_retention")
    try:
        cleared = reset_errors(tables.df("error_log"), ctx.program, RETENTION_PROCEDURE)
        staging, ledger = (tables.with_stored_month(n) for n in ("topup_staging", "topup_ledger"))

        reconciled_path = f"{out_dir}/staging_reconciliation"
        expired = ops.select_expired_staging(staging, ctx.as_of, staging_months)
        write_table(ops.reconcile_staging(expired, ledger), reconciled_path)
        reconciled = spark.read.parquet(reconciled_path)

        candidates_path = f"{out_dir}/archive_candidates"
        settled = ops.select_settled_ledger(ledger, ctx.as_of, ledger_months)
        write_table(ops.archive_candidates(settled, tables.df("topup_archive")), candidates_path)
        candidates = spark.read.parquet(candidates_path)

        archive_path = f"{out_dir}/topup_archive_appended"
        write_table(ops.archive_rows(candidates, ctx), archive_path)
        after = tables.appended("topup_archive", archive_path)
        months = months_touched(candidates.filter(F.col("action") == "archived"))
        left = ops.remaining_ledger(tables.in_months("topup_ledger", months), _stored_in(candidates, months),
                                    ctx.as_of, ledger_months)
        after = after.with_months_rewritten("topup_ledger", months, left, f"{out_dir}/topup_ledger")
        months = months_touched(reconciled.filter(F.col("action") == "purge"))
        left = ops.purge_staging(tables.in_months("topup_staging", months), _stored_in(reconciled, months),
                                 ctx.as_of, staging_months)
        after = after.with_months_rewritten("topup_staging", months, left, f"{out_dir}/topup_staging")
        errors_path = f"{out_dir}/error_log"
        write_table(cleared.unionByName(ops.retention_errors(reconciled, candidates, ctx)),
                    errors_path)
        actions_path = f"{out_dir}/retention_actions"
        write_table(ops.retention_actions(reconciled, candidates), actions_path)
        actions = spark.read.parquet(actions_path)

        counts = ops.retention_counts(actions).first().asDict()
        log.info("retention purged %s staging rows and archived %s ledger rows",
                 counts["purged"], counts["archived"])
        return RetentionRun(0, actions, after.replaced("error_log", errors_path), out_dir, counts)
    except Exception as exc:  # the job reports failure through its return code
        log.exception("retention failed")
        return RetentionRun(2, out_dir=out_dir, message=str(exc))


def _stored_in(rows: DataFrame, months: list[int | None]) -> DataFrame:
    """The rows that were read from the locations of ``months``."""
    stored = F.coalesce(STORED_MONTH, F.lit(-1))
    return rows.filter(stored.isin([-1 if m is None else m for m in months]))


def _checked(run: RetentionRun) -> RetentionRun:
    if run.return_code != 0:
        raise RuntimeError(f"retention failed ({run.return_code}): {run.message}")
    return run


def month_end_runs(first_month: date, last_month: date) -> list[datetime]:
    """23:00 on the last day of every month from ``first_month`` to ``last_month``."""
    runs = []
    year, month = first_month.year, first_month.month
    while (year, month) <= (last_month.year, last_month.month):
        last = calendar.monthrange(year, month)[1]
        runs.append(datetime(year, month, last, 23, 0, 0))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return runs


def run_catch_up(tables: Tables, first_month: date, last_month: date,
                 staging_months: int, ledger_months: int,
                 ctx: RunContext = DEFAULT_CONTEXT) -> tuple[DataFrame, Tables]:
    """Replays monthly retention in order, each run on the tables the previous one left."""
    out_root = new_run_dir(tables.spark, "retention_catch_up")
    results = None
    for as_of in month_end_runs(first_month, last_month):
        run = _checked(run_retention(tables, ctx.at(as_of), staging_months, ledger_months,
                                     f"{out_root}/{as_of:%Y%m}"))
        tables = run.tables
        tagged = run.actions.select(ts_literal(as_of).alias("run_as_of"), *ACTION_COLUMNS)
        results = tagged if results is None else results.unionByName(tagged)
    return results, tables


def run_orphan_repair(tables: Tables, ctx: RunContext = DEFAULT_REPAIR_CONTEXT,
                      staging_months: int = DEFAULT_STAGING_MONTHS,
                      out_dir: str | None = None) -> tuple[DataFrame, Tables]:
    """Resolve promoted staging rows without a ledger row, which retention keeps reporting.

    Orphans that the archive holds go.  The others are made pending again and
    promoted together with all other pending rows.  Returns ``id_record,
    transaction_id, action`` per orphan (purged, inserted, E001 or E002) and
    the tables as the repair left them.
    """
    spark = tables.spark
    out_dir = out_dir or new_run_dir(spark, "repair_orphans")
    expired = ops.select_expired_staging(tables.with_stored_month("topup_staging"), ctx.as_of, staging_months)
    repairs_path = f"{out_dir}/orphan_repairs"
    write_table(ops.orphan_repairs(ops.reconcile_staging(expired, tables.df("topup_ledger")),
                                   tables.df("topup_archive")), repairs_path)
    repairs = spark.read.parquet(repairs_path)
    months = months_touched(repairs.filter(F.col("repair").isNotNull()))
    changed = ops.reopened_staging(tables.in_months("topup_staging", months), _stored_in(repairs, months),
                                   ctx.as_of, staging_months)
    before = tables.with_months_rewritten("topup_staging", months, changed, f"{out_dir}/topup_staging")
    promotion = run_promotion(before, ctx, f"{out_dir}/promotion")
    if promotion.return_code != 0:
        raise RuntimeError(f"promotion failed: {promotion.message}")
    purged = repairs.filter(F.col("repair") == "purged").select(
        "id_record", "transaction_id", F.lit("purged").alias("action"))
    reopened = (repairs.filter(F.col("repair") == "reopened").select("id_record", "transaction_id")
                .join(promotion.outcomes.select("id_record", F.col("outcome").alias("action")), "id_record"))
    return purged.unionByName(reopened), promotion.tables


# ---- entry points over a folder of tables ---------------------------------

def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables.from_dir(spark, base_dir, RETENTION_TABLES)


def _run(spark: SparkSession, base_dir: str) -> RetentionRun:
    return _checked(run_retention(_tables(spark, base_dir)))


def apply_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs retention and returns one row per acted-on row."""
    return _run(spark, base_dir).actions.select(*ACTION_COLUMNS)


def select_expired_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    staging = _tables(spark, base_dir).df("topup_staging")
    return ops.select_expired_staging(staging, DEFAULT_AS_OF, DEFAULT_STAGING_MONTHS) \
        .select("id_record", "creation_date")


def select_settled_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = _tables(spark, base_dir).df("topup_ledger")
    return ops.select_settled_ledger(ledger, DEFAULT_AS_OF, DEFAULT_LEDGER_MONTHS) \
        .select("id_record", "creation_date")


def reconcile_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    expired = ops.select_expired_staging(t.df("topup_staging"), DEFAULT_AS_OF,
                                         DEFAULT_STAGING_MONTHS)
    return ops.reconcile_staging(expired.select("id_record"), t.df("topup_ledger")) \
        .select("id_record", "in_ledger", F.col("action"))


def purge_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs retention and returns the purged staging table it wrote."""
    return scan_table(spark, _run(spark, base_dir).tables.paths["topup_staging"], STAGING) \
        .select("id_record", "status", "creation_date")


def archive_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs retention and returns the rows it appended to the archive."""
    run = _run(spark, base_dir)
    return scan_table(spark, f"{run.out_dir}/topup_archive_appended", ARCHIVE) \
        .select("id_record", "transaction_id", "refill_amount", "creation_date_bck",
                "created_by_bck", "request_id_bck")


def log_retention_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs retention and returns the error rows it appended to the log."""
    run = _run(spark, base_dir)
    reconciled = spark.read.parquet(f"{run.out_dir}/staging_reconciliation")
    candidates = spark.read.parquet(f"{run.out_dir}/archive_candidates")
    return ops.retention_errors(reconciled, candidates, DEFAULT_CONTEXT)


def retention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.retention_counts(apply_retention(spark, base_dir))


def repeated_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows the monthly catch-up keeps reporting as orphans."""
    return ops.repeated_orphans(retention_catch_up(spark, base_dir))


def retention_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each month-end retention run of the catch-up range would do, without writing."""
    t = _tables(spark, base_dir)
    return ops.retention_preview(t.df("topup_staging"), t.df("topup_ledger"),
                                 t.df("topup_archive"),
                                 month_end_runs(DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH),
                                 DEFAULT_STAGING_MONTHS, DEFAULT_LEDGER_MONTHS)


def retention_catch_up(spark: SparkSession, base_dir: str) -> DataFrame:
    results, _ = run_catch_up(_tables(spark, base_dir), DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH,
                              DEFAULT_STAGING_MONTHS, DEFAULT_LEDGER_MONTHS)
    return results


def repair_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the repair and returns what became of each orphan."""
    actions, _ = run_orphan_repair(_tables(spark, base_dir))
    return actions
