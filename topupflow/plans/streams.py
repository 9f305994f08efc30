"""Entry points that run the intake and promotion streams over a folder of tables.

Each call starts a stream with an available-now trigger over the folder's
request (or staging) table, lets it drain, and returns the committed outputs.
Progress is saved in a checkpoint under a new run folder, so the same stream
object can be restarted and resumes without repeating work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupflow.plans.intake import INTAKE_TABLES
from topupflow.plans.promotion import DEFAULT_CONTEXT, OUTCOME_COLUMNS, PROMOTION_TABLES
from topupflow.sources import Tables, new_run_dir, table_path
from topupflow.streaming.intake_stream import IntakeStream, start_intake_stream
from topupflow.streaming.promote_stream import PromoteStream, start_promote_stream


def _stream_path(base_dir: str, name: str) -> str:
    """A pattern that only the table's own path matches.

    A stream cannot start from a single file, but it can from a pattern, which
    reads a table stored as one file and one stored as a folder alike.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def run_intake_stream(spark: SparkSession, base_dir: str) -> IntakeStream:
    run_dir = new_run_dir(spark, "stream_intake")
    stream = IntakeStream(Tables.from_dir(spark, base_dir, INTAKE_TABLES), f"{run_dir}/outputs")
    query = start_intake_stream(spark, _stream_path(base_dir, "topup_requests"), stream,
                                f"{run_dir}/checkpoint")
    query.awaitTermination()
    return stream


def stream_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses written by the intake stream, one per request."""
    return run_intake_stream(spark, base_dir).responses()


def stream_intake_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running intake outcome counts per receipt day and reason."""
    return run_intake_stream(spark, base_dir).counts()


def run_promote_stream(spark: SparkSession, base_dir: str) -> PromoteStream:
    run_dir = new_run_dir(spark, "stream_promote")
    stream = PromoteStream(Tables.from_dir(spark, base_dir, PROMOTION_TABLES), DEFAULT_CONTEXT,
                           f"{run_dir}/outputs")
    query = start_promote_stream(spark, _stream_path(base_dir, "topup_staging"), stream,
                                 f"{run_dir}/checkpoint")
    query.awaitTermination()
    return stream


def stream_promote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes decided by the promotion stream, one per pending staging row."""
    return run_promote_stream(spark, base_dir).outcomes().select(*OUTCOME_COLUMNS)


def stream_promote_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion outcomes per micro-batch, with running totals, as staging streams in."""
    return run_promote_stream(spark, base_dir).counts()
