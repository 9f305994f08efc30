"""Which ids a growing table holds, kept so that a small batch reads little of it.

The ids and their row counts lie in runs.  A run is cut into buckets by a hash
of the id, each of about ``BUCKET_ROWS`` ids however large the run is.  A batch
looks only into the buckets that its own ids fall into, and then adds its new
ids as a run of its own.  When ``RUNS_PER_SIZE`` runs of similar size have
gathered they are merged, so that there are never many.

A run is never changed.  The list of runs is small and belongs to the batch
that left it, so a batch that is repeated starts from the same runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators.keys import key_counts
from topupflow.sources import write_table

BUCKET_ROWS = 100_000
RUNS_PER_SIZE = 8
# A batch whose ids fall into more buckets than this reads whole runs.
MAX_BUCKETS_READ = 10_000

BUCKET = "id_bucket"


class Run(NamedTuple):
    path: str
    rows: int
    buckets: int     # a power of two, so that buckets of a larger run tell those of a smaller one


def _size_class(run: Run) -> int:
    return max(run.rows, 1).bit_length() // (RUNS_PER_SIZE.bit_length() - 1)


class KnownIds:
    """The runs that describe one table as a batch left it."""

    def __init__(self, spark: SparkSession, key: str, runs: Iterable[Run] = ()):
        self.spark, self.key, self.runs = spark, key, list(runs)

    @classmethod
    def from_json(cls, spark: SparkSession, key: str, text: str) -> "KnownIds":
        return cls(spark, key, [Run(*run) for run in json.loads(text)])

    def to_json(self) -> str:
        return json.dumps(self.runs)

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _read(self, run: Run) -> DataFrame:
        return self.spark.read.schema(f"`{self.key}` string, rows long, {BUCKET} int").parquet(run.path)

    def _write(self, counts: DataFrame, rows: int, path: str) -> Run:
        """Store ``key, rows`` as a run of about ``rows`` ids."""
        buckets = 1 << (max(rows - 1, 0) // BUCKET_ROWS).bit_length()
        write_table(counts.withColumn(BUCKET, self._bucket(buckets)).repartition(BUCKET), path, [BUCKET])
        return Run(path, rows, buckets)

    def near(self, ids: DataFrame) -> DataFrame:
        """``key, rows`` of every known id in the buckets that ``ids`` fall into."""
        most = max((run.buckets for run in self.runs), default=1)
        touched = None
        if most > 1:
            found = (ids.filter(F.col(self.key).isNotNull()).select(self._bucket(most).alias("b")).distinct()
                     .limit(MAX_BUCKETS_READ + 1).collect())
            touched = [r["b"] for r in found] if len(found) <= MAX_BUCKETS_READ else None
        parts = [self.spark.createDataFrame([], f"`{self.key}` string, rows long")]
        for run in self.runs:
            rows = self._read(run)
            if touched is not None:
                rows = rows.filter(F.col(BUCKET).isin(sorted({b % run.buckets for b in touched})))
            parts.append(rows.select(self.key, "rows"))
        return reduce(DataFrame.unionByName, parts)

    def counts(self, ids: DataFrame, out: str) -> DataFrame:
        """``key, out``: rows that the table holds of each of ``ids``, and maybe of others near them."""
        return self.near(ids).groupBy(self.key).agg(F.sum("rows").alias(out))

    def with_rows(self, table: DataFrame, rows: int, path: str) -> "KnownIds":
        """These ids and those of ``table``, which has about ``rows`` rows; new runs go under ``path``."""
        if not rows:
            return self
        runs = [*self.runs, self._write(key_counts(table, self.key, "rows"), rows, f"{path}/added")]
        merges = 0
        while True:
            alike = [r for r in runs if _size_class(r) == _size_class(runs[-1])]
            if len(alike) < RUNS_PER_SIZE:
                return KnownIds(self.spark, self.key, runs)
            merges += 1
            together = reduce(DataFrame.unionByName, [self._read(r).select(self.key, "rows") for r in alike])
            merged = self._write(together.groupBy(self.key).agg(F.sum("rows").alias("rows")),
                                 sum(r.rows for r in alike), f"{path}/merged-{merges}")
            runs = [r for r in runs if r not in alike] + [merged]
