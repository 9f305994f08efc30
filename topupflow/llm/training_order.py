"""Token sequences in a fixed random order, for training that reads front to back.

Texts are tokenised and laid end to end in sequences of one length.  A keyed
permutation gives each sequence its slot in the training order: a Feistel
network over the next power of four, applied again while its result lies
beyond the last sequence (cycle walking).  It needs no table, and the same key
always gives the same order.  Range partitions then hold consecutive slots,
and every record has the same size, so a reader can resume at any slot.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import broadcast_if_small
from topupflow.llm.byte_bpe import PIECES, default_rank_file
from topupflow.llm.common import read_table, staged, text_bytes
from topupflow.sources import new_run_dir

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_SHARD = 8192
KEY = 0x5EED
ROUNDS = 6


def feistel_slots(index: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """The slot of each index in a keyed permutation of ``range(count)``."""
    half = np.uint64(max((int(count - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 64, ROUNDS, dtype=np.uint64)
    slots = index.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=table, special_tokens={})


def token_sequences(documents: DataFrame, rank_file: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Texts as 16-bit token ids, laid end to end in sequences of ``length`` tokens.

    An end mark, the first id after the vocabulary, follows each text and
    fills the last sequence of each part.  Returns ``part``, ``nth``
    (the place in it), ``doc_ids`` and ``tokens``.
    """
    with open(rank_file or default_rank_file(), "rb") as file:
        ranks = file.read()
    end = max(int(line.split()[1]) for line in ranks.splitlines()) + 1
    if end >= 1 << 16:
        raise ValueError("the vocabulary does not fit into 16 bits")

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, nth = _tokenizer(ranks).encode_ordinary, TaskContext.get().partitionId(), 0
        waiting: list[np.ndarray] = []
        ids: list[int | None] = []

        def cut(count: int) -> pa.RecordBatch:
            """Hand on the first ``count`` sequences and leave the rest waiting."""
            nonlocal waiting, ids, nth
            tokens, ends = np.concatenate(waiting), np.cumsum([len(w) for w in waiting])
            bounds = np.arange(count + 1) * length
            first = np.searchsorted(ends, bounds, "right")
            last = np.searchsorted(ends, bounds[1:], "left")
            rows = pa.RecordBatch.from_arrays(
                [pa.array([part] * count, pa.int32()), pa.array(range(nth, nth + count), pa.int64()),
                 pa.array([ids[a:b + 1] for a, b in zip(first, last)], pa.list_(pa.int64())),
                 pa.array([t.tobytes() for t in tokens[:bounds[-1]].reshape(count, length)])],
                ["part", "nth", "doc_ids", "tokens"])
            kept = first[-1]
            waiting, ids, nth = waiting[kept:], ids[kept:], nth + count
            if waiting:
                waiting[0] = tokens[bounds[-1]:ends[kept]]
            return rows

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                tokens = encode(text.as_py().decode("utf-8", "replace"))
                if tokens:
                    waiting.append(np.array([*tokens, end], "<u2"))
                    ids.append(doc_id.as_py())
                    size += len(tokens) + 1
                if size >= 64 * length:
                    yield cut(size // length)
                    size %= length
        if size:
            waiting[-1] = np.append(waiting[-1], np.full(-size % length, end, "<u2"))
            yield cut(-(-size // length))

    schema = "part int, nth long, doc_ids array<long>, tokens binary"
    return documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(lay, schema)


def placed_sequences(documents: DataFrame, rank_file: str | None = None, length: int = SEQUENCE_TOKENS,
                     per_shard: int = SEQUENCES_PER_SHARD, key: int = KEY) -> DataFrame:
    """All sequences with their place in training order, not yet sorted by it.

    Returns ``slot``, ``shard``, ``byte_offset`` (where :func:`write_shards`
    puts the record in its shard), ``doc_ids`` and ``tokens``.  NULL and empty
    texts have no tokens; repeated rows are laid out each time.  Other columns
    are ignored.
    """
    # Zstandard finds more in 16-bit tokens than the default codec, and the shards need as much room again.
    sequences = staged(token_sequences(documents, rank_file, length), "training-order", "zstd")
    # One row for each task that made sequences.
    parts = sequences.groupBy("part").count().orderBy("part").collect()
    before = np.cumsum([0, *(r["count"] for r in parts)]).tolist()
    total = before[-1]
    offsets = documents.sparkSession.createDataFrame(
        [(r["part"], b) for r, b in zip(parts, before)], "part int, before long")

    @F.pandas_udf("long")
    def slots(index):
        return pd.Series(feistel_slots(index.to_numpy(), total, key))

    placed = sequences.join(F.broadcast(offsets), "part").withColumn("slot", slots(F.col("before") + F.col("nth")))
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    return placed.select("slot", shard.alias("shard"), (F.col("slot") % per_shard * (2 * length + 1)).alias("byte_offset"),
                         "doc_ids", "tokens")


def in_shards(placed: DataFrame) -> DataFrame:
    """Placed sequences in training order, each shard whole and sorted in one partition."""
    last = placed.agg(F.max("shard")).first()[0] or 0
    return placed.repartitionByRange(last + 1, "shard").sortWithinPartitions("shard", "slot")


def in_training_order(documents: DataFrame, rank_file: str | None = None, length: int = SEQUENCE_TOKENS,
                      per_shard: int = SEQUENCES_PER_SHARD, key: int = KEY) -> DataFrame:
    """:func:`placed_sequences`, sorted :func:`in_shards`."""
    return in_shards(placed_sequences(documents, rank_file, length, per_shard, key))


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard to a file of its own in ``path/shard=<n>``.

    A record is the little-endian tokens of a sequence and a newline, so all
    have the same size and slot order; ``byte_offset`` says where each begins.
    """
    records = ordered.select(F.col("tokens").cast("string").alias("value"), "shard")
    records.write.partitionBy("shard").text(path)


def with_shard_files(placed: DataFrame) -> DataFrame:
    """Write the shards to a new folder in shared storage and add each record's file as ``path``.

    Only the files are sorted; the rows returned are in the order of ``placed``.
    """
    folder = new_run_dir(placed.sparkSession, "training-shards")
    write_shards(in_shards(placed), folder)
    files = placed.sparkSession.read.format("binaryFile").load(folder).select(
        "path", F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("int").alias("shard"))
    return placed.join(broadcast_if_small(files), "shard").select(*placed.columns, "path")


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token sequences of all documents with their place in the shards, which are written."""
    return with_shard_files(placed_sequences(read_table(spark, base_dir, "documents")))
