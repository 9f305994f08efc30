"""Helpers shared by the text operators: reading, staging, and whole texts as byte arrays."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.sources import new_run_dir, table_path, write_table

# Numpy works on this many text bytes at a time, so its memory does not follow the batch size.
# A longer text is a block of its own.
BLOCK_BYTES = 1 << 18


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(table_path(base_dir, name))


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text, none for NULL."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def staged(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    That cuts the lineage: a lost executor repeats a scan, not the work before
    it.  It also lets Spark split skewed keys when the table is joined.
    """
    path = new_run_dir(df.sparkSession, job)
    write_table(df, path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(column: str = "doc_id") -> Column:
    """Whether a row is kept from training: a quarter of the ids, chosen by their CRC-32."""
    crc = F.crc32(F.col(column).cast("string").cast("binary"))
    return F.coalesce(crc % 4 == 2, F.lit(False))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def release_memory() -> None:
    """Give memory that this Python process no longer uses back to the system.

    Spark keeps Python workers from stage to stage, and what they once held
    would otherwise count against the executor for as long as they live.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def with_memory_released(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
                         ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow`` that calls :func:`release_memory` when a task is done."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into blocks of texts.

    Yields the rows of a block, the bytes of their texts in one array, and
    where each text starts in it, followed by the end of the last.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[ends[first]:ends[last]],
                   ends[first:last + 1] - ends[first])
            first = last
