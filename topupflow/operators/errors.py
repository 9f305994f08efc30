"""The row-level error log: clearing a job's old rows and emitting new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.context import RunContext
from topupflow.functions import ts_literal
from topupflow.sources.schemas import ERRORS

# Readable meaning of each error code the jobs log.
ERROR_DESCRIPTIONS = {
    "E001": "Transaction id already in the ledger",
    "E002": "Ledger refused the row",
    "E003": "Archive refused the row",
    "E004": "Promoted staging row has no ledger row",
}

# Table names written to current_table and event_table.
STAGING_TABLE = "TOPUP_STAGING"
LEDGER_TABLE = "TOPUP_LEDGER"
ARCHIVE_TABLE = "TOPUP_ARCHIVE"


def reset_errors(errors: DataFrame, program: str | None, procedure: str | None) -> DataFrame:
    """The log without one job's earlier rows; NULL matches only NULL, repeats stay."""
    mine = (F.col("program_name").eqNullSafe(F.lit(program))
            & F.col("current_procedure").eqNullSafe(F.lit(procedure)))
    return errors.filter(~mine)


def describe(code: Column) -> Column:
    """Readable text for an error code, NULL for codes without one."""
    out = F.lit(None).cast("string")
    for key, text in ERROR_DESCRIPTIONS.items():
        out = F.when(code == F.lit(key), F.lit(text)).otherwise(out)
    return out


def error_rows(failed: DataFrame, code: Column, key: Column, current_table: str,
               event_table: str, procedure: str, ctx: RunContext,
               with_description: bool = True) -> DataFrame:
    """One error-log row per failed row, in the log's column order.

    ``key`` is written to both current_key and event_key; start_date and
    creation_date are the run time, sql_code is NULL.
    """
    now = ts_literal(ctx.as_of)
    descr = describe(code) if with_description else F.lit(None).cast("string")
    return failed.select(
        F.lit(ctx.program).alias("program_name"), F.lit(procedure).alias("current_procedure"),
        now.alias("start_date"), F.lit(current_table).alias("current_table"),
        key.alias("current_key"), code.alias("error_code"), descr.alias("error_descr"),
        F.lit(None).cast("int").alias("sql_code"), F.lit(event_table).alias("event_table"),
        key.alias("event_key"), F.lit(ctx.request_id).cast("bigint").alias("request_id"),
        now.alias("creation_date"), F.lit(ctx.user_id).cast("bigint").alias("created_by"),
    ).select([F.col(f.name).cast(f.dataType) for f in ERRORS.fields])
