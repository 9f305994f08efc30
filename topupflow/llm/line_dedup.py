"""Drops lines that many documents share, such as menus, notices and footers.

Lines are compared without white space at their ends and without regard to
the case of A-Z.  How many documents hold each line is kept in runs: tables of
line hashes, sorted and cut into the same hash buckets.  Every batch of
documents is counted, loses the lines that a run already knows to be common,
and is added as a run of its own.  When a level holds enough runs, they are
merged into one of the next level.  A batch meets the known lines bucket by
bucket, so these are not shuffled again; a merge shuffles the counts of its
runs.  A document that arrives later costs no second look at the earlier ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import read_table, staged, unused_name
from topupflow.sources import default_buckets, new_run_dir, write_bucketed

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 4
# A table stored in several files is counted in up to so many batches.
MAX_BATCHES = 8

BLANKS = " \t\n\x0b\x0c\r"
# Two independent 64-bit hashes name a line or a text.
KEY = ["hash", "second_hash"]


def _hashes(value: Column, names: Iterable[str] = KEY) -> list[Column]:
    first, second = names
    return [F.xxhash64(value).alias(first), F.xxhash64(F.lit(1), value).alias(second)]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def documents_per_line(documents: DataFrame) -> DataFrame:
    """``hash, second_hash, documents``: how many rows hold each line that is not blank."""
    keys = documents.select(F.explode(F.array_distinct(F.transform(_lines(F.col("text")), _line_key))).alias("line"))
    return (keys.filter("line != ''").select(*_hashes(F.col("line")))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents")))


class LineRuns:
    """Counts of documents per line, batch by batch."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self.min_documents = min_documents
        self.buckets = default_buckets(spark)
        self.root = new_run_dir(spark, "line_runs")
        self.levels: list[list[DataFrame]] = [[]]
        self.common: list[DataFrame] = []
        self.written = 0

    def add(self, documents: DataFrame) -> None:
        """Count a batch and keep the counts of lines that are not known to be common."""
        fresh = reduce(lambda counts, run: counts.join(run, KEY, "left_anti"), self.common,
                       documents_per_line(documents))
        self._push(0, self._write(fresh))

    def _write(self, run: DataFrame) -> DataFrame:
        self.written += 1
        return write_bucketed(run, f"{self.root}/run-{self.written:05d}", KEY, self.buckets)

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            runs, self.levels[level] = self.levels[level], []
            self._push(level + 1, self._merge(runs))

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        """One run of the lines still rare; those in enough documents become a run of common lines."""
        merged = self._write(reduce(DataFrame.unionByName, runs).groupBy(*KEY)
                             .agg(F.sum("documents").alias("documents")))
        self.common.append(self._write(merged.filter(F.col("documents") >= self.min_documents).select(*KEY)))
        if len(self.common) == RUNS_PER_LEVEL:
            self.common = [self._write(reduce(DataFrame.unionByName, self.common).distinct())]
        return merged.filter(F.col("documents") < self.min_documents)

    def common_lines(self) -> DataFrame:
        """``hash, second_hash`` of every line in ``min_documents`` documents or more."""
        runs = [run for level in self.levels for run in level]
        if runs:
            self.levels = [[] for _ in self.levels] + [[self._merge(runs)]]
        # A union of runs may only be grouped where it is written.
        return self._write(reduce(DataFrame.unionByName, self.common).distinct())


def find_common_lines(batches: Iterable[DataFrame], min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines, as hashes, that at least ``min_documents`` rows of all batches hold."""
    runs = None
    for batch in batches:
        runs = runs or LineRuns(batch.sparkSession, min_documents)
        runs.add(batch)
    if runs is None:
        raise ValueError("there must be a batch, if only an empty one")
    return runs.common_lines()


def without_lines(documents: DataFrame, common: DataFrame, text: str = "text", dropped: str | None = None) -> DataFrame:
    """``documents`` without the lines in ``common``; ``dropped`` names a column for their count.

    Every other line stays as it is, joined by newlines, and so do the other
    columns and the rows, repeated ones too.  A NULL text stays NULL.
    """
    lines = documents.select(*_hashes(F.col(text), ("text_hash", "second_text_hash")),
                             F.posexplode(_lines(F.col(text))).alias("position", "line"))
    lines = lines.select("text_hash", "second_text_hash", "position", _line_key(F.col("line")).alias("line"))
    # The common lines are written first: Spark can then split a line that very many documents hold.
    found = (lines.filter("line != ''").select("text_hash", "second_text_hash", "position", *_hashes(F.col("line")))
             .join(staged(common, "common_lines"), KEY, "left_semi"))
    # Equal texts lose equal lines, so they share a row here.
    cuts = staged(found.groupBy("text_hash", "second_text_hash").agg(F.collect_set("position").alias("positions")),
                  "line_cuts")
    names = [unused_name(documents, n) for n in ("text_hash", "second_text_hash", "cut_positions")]
    cuts = cuts.toDF(*names)

    @F.pandas_udf("string")
    def cut(texts, positions):
        return pd.Series([None if t is None else _cut(t, set(drop)) for t, drop in zip(texts, positions)], dtype=object)

    rows = documents.select("*", *_hashes(F.col(text), names[:2])).join(cuts, names[:2], "left")
    positions = F.col(names[2])
    # Only texts that lose a line go through Python.
    shorter = F.when(positions.isNull(), F.col(text)).otherwise(cut(F.when(positions.isNotNull(), F.col(text)), positions))
    columns = [shorter.alias(c) if c == text else F.col(c) for c in documents.columns]
    if dropped:
        columns.append(F.coalesce(F.size(positions), F.lit(0)).cast("long").alias(dropped))
    return rows.select(*columns)


def _cut(text: str, drop: set[int]) -> str:
    return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in drop)


def file_batches(spark: SparkSession, table: DataFrame) -> Iterator[DataFrame]:
    """The files of a stored table, dealt over at most ``MAX_BATCHES`` batches."""
    files = sorted(table.inputFiles())
    for k in range(min(MAX_BATCHES, len(files))):
        yield spark.read.schema(table.schema).parquet(*files[k::MAX_BATCHES])


def line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document, how many of them are common, and a digest of the text without those."""
    table = read_table(spark, base_dir, "documents").select("doc_id", "text")
    counted = table.withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
    kept = without_lines(counted, find_common_lines(file_batches(spark, table)), dropped="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
