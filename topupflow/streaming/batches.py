"""Exactly-once outputs for ``foreachBatch`` handlers.

Structured Streaming may hand a micro-batch to ``foreachBatch`` again after a
restart.  Each attempt at a batch writes its outputs under a fresh folder
``<root>/<output>/batch_id=<n>/attempt=<id>`` and, only when every output is
written, adds one row to ``<root>/commits/batch_id=<n>``.  A batch that already
has a commit row is skipped, and readers see only committed attempts (the earliest
one if two ever commit), so a replay adds nothing twice and a half-written
attempt is simply never read.  Nothing is overwritten or deleted.

A commit also stores what the next batch starts from.  Spark numbers the
batches of a stream without gaps, so a batch reads only the commit before its
own.  The state before the first batch is stored as batch -1, and a restarted
stream finds it there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "batch_id long, attempt string, last_id long, known_ids string"
START = -1


class BatchOutputs:
    """Committed, per-micro-batch outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/commits"
        # An empty append creates the folder, so reads work before any commit.
        spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(self.commits_path)

    def _all_commits(self) -> DataFrame:
        """One committed attempt per batch id, with the state it left; the start is batch -1."""
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        return rows.groupBy("batch_id").agg(F.min(F.struct("attempt", "last_id", "known_ids")).alias("first")) \
            .select("batch_id", "first.*")

    def commits(self) -> DataFrame:
        return self._all_commits().filter(F.col("batch_id") > START)

    def commit_of(self, batch_id: int) -> Row | None:
        """The commit of one batch; no other batch's is read."""
        return self._all_commits().filter(F.col("batch_id") == batch_id).first()

    def is_committed(self, batch_id: int) -> bool:
        return self.commit_of(batch_id) is not None

    def state_before(self, batch_id: int) -> Row:
        """What the batch before ``batch_id`` left: ``last_id`` and ``known_ids``."""
        return self.commit_of(batch_id - 1) or self.commit_of(START)

    @staticmethod
    def new_attempt() -> str:
        return "a" + uuid.uuid4().hex[:16]

    def path(self, output: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{output}/batch_id={batch_id}/attempt={attempt}"

    def commit(self, batch_id: int, attempt: str, last_id: int, known_ids: str) -> None:
        self.spark.createDataFrame([(batch_id, attempt, last_id, known_ids)], COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").partitionBy("batch_id").parquet(self.commits_path)

    def read(self, output: str, schema: StructType, with_batch: bool = False) -> DataFrame:
        """Every committed batch's rows of ``output``, each batch once."""
        columns = [f.name for f in schema]
        place = StructType.fromDDL("batch_id long, attempt string")
        whole = StructType([*schema, *place])
        if self.commits().limit(1).count():
            rows = self.spark.read.schema(whole).parquet(f"{self.root}/{output}")
        else:
            rows = self.spark.createDataFrame([], whole)
        kept = rows.join(self.commits().select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi")
        return kept.select(*(["batch_id"] if with_batch else []), *columns)
