"""Streaming intake: the batch intake rules applied micro-batch by micro-batch.

The ids in staging are the state, those of the original table and of every
row staged by earlier committed micro-batches.  They are indexed, so a small
micro-batch reads few of them, however long the stream has run.  It is numbered
from the watermark the previous batch left, so a request whose
id was accepted in an earlier batch is a duplicate and ids keep increasing
with ``arrival_seq``.  With micro-batches in arrival order, the union of all
batches' outputs equals one batch intake over the whole input.  Late refill
dates and late arrivals are treated like any other request; nothing is
dropped for its timing, so no watermark or state expiry is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topupflow.operators.intake import classify_against
from topupflow.plans.intake import IntakeOutputs, current_watermark, intake_step
from topupflow.sources import Tables, scan_table
from topupflow.sources.schemas import INTAKE_COUNTS, REQUESTS, RESPONSES, STAGING
from topupflow.streaming.batches import START, BatchOutputs
from topupflow.streaming.known_ids import KnownIds


class IntakeStream:
    """The ``foreachBatch`` handler and the committed outputs of one intake stream."""

    def __init__(self, base: Tables, out_root: str):
        self.base = base
        self.outputs = BatchOutputs(base.spark, out_root)
        if not self.outputs.is_committed(START):
            staged, attempt = base.df("topup_staging"), self.outputs.new_attempt()
            known = KnownIds(base.spark, "transaction_id").with_rows(
                staged, staged.count(), self.outputs.path("known_ids", START, attempt))
            self.outputs.commit(START, attempt, current_watermark(base), known.to_json())

    def staging(self) -> DataFrame:
        """Staging as left by every committed micro-batch so far."""
        return self.base.df("topup_staging").unionByName(self.staged())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.outputs.is_committed(batch_id):
            return
        attempt = self.outputs.new_attempt()
        path = lambda name: self.outputs.path(name, batch_id, attempt)
        out = IntakeOutputs(path("classified_requests"), path("topup_staging"),
                            path("responses"), path("intake_counts"))
        before = self.outputs.state_before(batch_id)
        known = KnownIds.from_json(self.base.spark, "transaction_id", before.known_ids)
        classified = classify_against(batch, lambda ids: known.counts(ids, "staged_count"))
        new_mark = intake_step(classified, before.last_id, out)
        staged = scan_table(self.base.spark, out.staged, STAGING)
        known = known.with_rows(staged, new_mark - before.last_id, path("known_ids"))
        self.outputs.commit(batch_id, attempt, new_mark, known.to_json())

    def responses(self) -> DataFrame:
        return self.outputs.read("responses", RESPONSES)

    def staged(self) -> DataFrame:
        return self.outputs.read("topup_staging", STAGING)

    def counts(self) -> DataFrame:
        """Running outcome counts per receipt day and reason over all committed batches."""
        per_batch = self.outputs.read("intake_counts", INTAKE_COUNTS)
        return per_batch.groupBy("received_day", "reason") \
            .agg(F.sum("requests").cast("bigint").alias("requests"))


def start_intake_stream(spark: SparkSession, source_dir: str, stream: IntakeStream,
                        checkpoint: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start reading requests from ``source_dir`` (Parquet files, declared schema)."""
    reader = spark.readStream.schema(REQUESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream.foreachBatch(stream.handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
