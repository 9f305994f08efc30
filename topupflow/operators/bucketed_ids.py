"""The ids of a growing table in hash buckets, for batch runs that bring very many ids.

A run that looks up few ids can send them to the table.  For many, the table
would have to be shuffled by id in every run.  Here its row counts per id are
stored in sorted buckets once, so a run shuffles only its own ids, and then
adds those that it appended.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from topupflow.operators.keys import key_counts
from topupflow.sources import default_buckets, read_bucketed, write_bucketed

# Once so many parts have gathered, they are merged into one.
MAX_PARTS = 8


@dataclass(frozen=True)
class BucketedIds:
    """Where the row counts per ``key`` lie: one part for each append since the last merge.

    It holds plain values only, so it can be kept from one session to the
    next.  Parts are never changed.  If rows are deleted from the table, index
    it anew.
    """

    key: str
    buckets: int
    parts: tuple[str, ...] = ()

    @classmethod
    def of(cls, table: DataFrame, key: str, path: str) -> "BucketedIds":
        """Index ``table``; the buckets go to the new location ``path``."""
        return cls(key, default_buckets(table.sparkSession)).with_rows(table, path)

    def _read(self, spark: SparkSession) -> list[DataFrame]:
        schema = StructType([StructField(self.key, StringType()), StructField("rows", LongType())])
        return [read_bucketed(spark, p, schema, [self.key], self.buckets) for p in self.parts]

    def counts(self, ids: DataFrame, out: str) -> DataFrame:
        """``key, out``: how many rows the table has of each of ``ids``, without those it lacks.

        ``ids`` has one row per key.  Only they are shuffled, once for all parts.
        """
        found, rows = ids.select(self.key), F.lit(0).cast("long")
        for k, part in enumerate(self._read(ids.sparkSession)):
            found = found.join(part.withColumnRenamed("rows", f"rows_{k}"), self.key, "left")
            rows = rows + F.coalesce(f"rows_{k}", F.lit(0))
        return found.select(self.key, rows.alias(out)).filter(F.col(out) > 0)

    def with_rows(self, table: DataFrame, path: str) -> "BucketedIds":
        """These ids and those of ``table``, which are written to the new location ``path``."""
        write_bucketed(key_counts(table, self.key, "rows"), path, [self.key], self.buckets)
        grown = BucketedIds(self.key, self.buckets, (*self.parts, path))
        if len(grown.parts) < MAX_PARTS:
            return grown
        merged = f"{path}-merged"
        together = reduce(DataFrame.unionAll, grown._read(table.sparkSession)).groupBy(self.key)
        write_bucketed(together.agg(F.sum("rows").alias("rows")), merged, [self.key], self.buckets)
        return BucketedIds(self.key, self.buckets, (merged,))
