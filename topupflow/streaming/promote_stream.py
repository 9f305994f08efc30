"""Streaming promotion: staged rows promoted as they reach staging.

Each micro-batch of staging rows is decided against the original ledger plus
every row inserted by earlier committed micro-batches.  Their ids are indexed,
so a small micro-batch reads few of them.  With micro-batches in
``id_record`` order this equals one batch promotion: an id's winner is its
lowest acceptable row, whichever batch holds it, and every later row of that
id finds the id in the ledger.  Errors are cleared once for the program and
then logged per batch; status changes are merged into staging at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topupflow.context import PROMOTE_PROCEDURE, RunContext
from topupflow.operators import promotion as ops
from topupflow.operators.errors import reset_errors
from topupflow.sources import Tables, scan_table, write_table
from topupflow.sources.schemas import ERRORS, LEDGER, OUTCOME_COUNTS, STAGING
from topupflow.sources.schemas import PROMOTION_OUTCOMES as OUTCOMES_SCHEMA
from topupflow.streaming.batches import START, BatchOutputs
from topupflow.streaming.known_ids import KnownIds


class PromoteStream:
    """The ``foreachBatch`` handler and the committed outputs of one promotion stream."""

    def __init__(self, base: Tables, ctx: RunContext, out_root: str):
        self.base = base
        self.ctx = ctx
        self.outputs = BatchOutputs(base.spark, out_root)
        if not self.outputs.is_committed(START):
            ledger, attempt = base.df("topup_ledger"), self.outputs.new_attempt()
            known = KnownIds(base.spark, "transaction_id").with_rows(
                ledger, ledger.count(), self.outputs.path("known_ids", START, attempt))
            self.outputs.commit(START, attempt, 0, known.to_json())

    def ledger(self) -> DataFrame:
        return self.base.df("topup_ledger").unionByName(self.appended())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.outputs.is_committed(batch_id):
            return
        spark = batch.sparkSession
        attempt = self.outputs.new_attempt()
        path = lambda name: self.outputs.path(name, batch_id, attempt)
        known = KnownIds.from_json(self.base.spark, "transaction_id", self.outputs.state_before(batch_id).known_ids)
        write_table(ops.decide_against(ops.select_pending(batch), lambda ids: known.counts(ids, "ledger_rows")),
                    path("promotion_outcomes"))
        decided = spark.read.schema(OUTCOMES_SCHEMA).parquet(path("promotion_outcomes"))
        write_table(ops.ledger_rows(decided.filter(F.col("outcome") == "inserted"), self.ctx),
                    path("topup_ledger_appended"))
        write_table(ops.promotion_errors(decided, self.ctx), path("error_rows"))
        write_table(decided.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
                    .select("outcome", "rows"), path("outcome_counts"))
        inserted = scan_table(spark, path("topup_ledger_appended"), LEDGER)
        known = known.with_rows(inserted, inserted.count(), path("known_ids"))
        self.outputs.commit(batch_id, attempt, 0, known.to_json())

    def outcomes(self) -> DataFrame:
        return self.outputs.read("promotion_outcomes", OUTCOMES_SCHEMA)

    def counts(self) -> DataFrame:
        """``batch_id, outcome, rows, running_rows`` over the committed micro-batches.

        Each batch stores its own outcome counts (one row per outcome), so
        the running totals are a window over that small table, never over
        the decided rows.
        """
        per_batch = self.outputs.read("outcome_counts", OUTCOME_COUNTS, with_batch=True)
        so_far = (Window.partitionBy("outcome").orderBy("batch_id")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return per_batch.withColumn("running_rows",
                                    F.sum("rows").over(so_far).cast("bigint"))

    def appended(self) -> DataFrame:
        return self.outputs.read("topup_ledger_appended", LEDGER)

    def error_log(self) -> DataFrame:
        cleared = reset_errors(self.base.df("error_log"), self.ctx.program, PROMOTE_PROCEDURE)
        return cleared.unionByName(self.outputs.read("error_rows", ERRORS))

    def staging(self) -> DataFrame:
        """Staging with every decided row's new status merged in by id_record."""
        return ops.updated_staging(self.base.df("topup_staging"), self.outcomes(), self.ctx)


def start_promote_stream(spark: SparkSession, source_dir: str, stream: PromoteStream,
                         checkpoint: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start reading staged rows from ``source_dir`` (Parquet files, declared schema)."""
    reader = spark.readStream.schema(STAGING)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream.foreachBatch(stream.handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
