"""Shards of nearly equal size, with equal texts always in the same shard.

Groups of equal texts cannot be divided.  They are sorted by size, and each
enters the shard with the least room that still holds it.  Shards are kept in
a balanced tree by the room left, so finding that one takes a few steps.

Groups of one size are interchangeable, and after one of them enters a shard,
that shard stays the tightest while it holds another.  So whole runs of equal
groups are placed at once, and packing needs only the number of groups of each
size.  ``n`` different sizes take at least ``n * n / 2`` bytes of text, so that
table stays small: its length grows at most with the root of the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.functions import broadcast_if_small
from topupflow.llm.common import read_table, staged, text_bytes
from topupflow.operators.keys import number_consecutively

SHARDS = 16
# Rows numbered together.
ROWS_PER_RUN = 100_000


class RoomTree:
    """Bins ordered by the room left in them, as a treap.

    A node is ``[(room, bin), priority, left, right]``.  Priorities are hashes
    of the bin, so the tree stays balanced and a rerun builds the same one.
    """

    def __init__(self):
        self.root = None

    def _split(self, node, key):
        """The parts of a tree below ``key`` and from ``key`` on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self.root, (room, number))
        node = [(room, number), zlib.crc32(b"%d" % number), None, None]
        self.root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        found = first[0]
        _, rest = self._split(high, (found[0], found[1] + 1))
        self.root = self._join(low, rest)
        return found


def best_fit(sizes: Iterable[tuple[int, int]], capacity: int, most: int | None = None
             ) -> list[tuple[int, int, int]] | None:
    """Pack groups into bins of ``capacity``, each into the tightest that holds it.

    ``sizes`` are pairs of a size and the number of groups that have it; sizes
    fall, and none exceeds ``capacity``.  Bins open as needed.  Returns runs of
    groups in that order, as size, number and bin, or None if more than
    ``most`` bins are needed.
    """
    tree, runs, opened = RoomTree(), [], 0
    for size, number in sizes:
        while number:
            found = tree.take_tightest(size)
            if found is None:
                if opened == most:
                    return None
                found, opened = (capacity, opened), opened + 1
            room, to = found
            fitting = min(number, room // size)
            runs.append((size, fitting, to))
            tree.add(room - fitting * size, to)
            number -= fitting
    return runs


def even_bins(sizes: list[tuple[int, int]], count: int) -> list[tuple[int, int, int]]:
    """Pack into ``count`` bins, by best fit with the least capacity that suffices.

    Takes and returns what :func:`best_fit` does.  A group of more than an
    even share gets a bin for itself.
    """
    own, rest, total = [], list(reversed(sizes)), sum(s * n for s, n in sizes)
    while rest and len(own) < count - 1 and rest[-1][0] * (count - len(own)) >= total:
        size, number = rest.pop()
        own.append((size, 1, len(own)))
        total -= size
        if number > 1:
            rest.append((size, number - 1))
    if not rest:
        return own
    rest.reverse()
    left = count - len(own)
    least = max(rest[0][0], -(-total // left))
    # Small groups fill the gaps, so little room beyond an even share is enough: try that first.
    failed, extra = -1, 0
    while (runs := best_fit(rest, least + extra, left)) is None:
        failed, extra = extra, 2 * extra + 1
    while extra - failed > 1:
        middle = (failed + extra) // 2
        fewer = best_fit(rest, least + middle, left)
        if fewer is None:
            failed = middle
        else:
            extra, runs = middle, fewer
    return own + [(size, number, len(own) + to) for size, number, to in runs]


def pack_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``same, shard`` for every row of ``groups``, which has the columns ``same`` (unique) and ``size``."""
    sizes = groups.groupBy("size").agg(F.count("*").alias("number")).orderBy(F.desc("size")).toArrow()
    runs = even_bins(list(zip(*(c.to_pylist() for c in sizes.columns))), shards)
    size, number, shard = np.array(runs, np.int64).reshape(-1, 3).T
    last = np.cumsum(number)
    runs = groups.sparkSession.createDataFrame(pa.table(
        {"size": size, "first": last - number + 1, "last": last, "shard": shard.astype(np.int32)}))
    # Numbered from 1 by falling size, as the runs are.
    ordered = number_consecutively(groups.withColumn("order", F.struct(-F.col("size"), "same")), "order", 0, "number")
    return ordered.join(broadcast_if_small(runs), "size").filter(F.col("number").between(F.col("first"), F.col("last"))) \
        .select("same", "shard")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``,
    ``law`` (``bytes``), ``shard``, ``slot`` (the place in the shard, from 0
    without gaps) and ``grown_shard``, always NULL under this law.  NULL and
    empty texts are equal.  Repeated rows each get a slot.  Other columns are
    ignored.
    """
    text = text_bytes()
    rows = staged(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same")), "shards")
    count = rows.count()
    groups = staged(rows.groupBy("same").agg(F.sum("size").alias("size")), "shards")
    of_group = staged(pack_groups(groups, shards), "shards")
    run = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(count // ROWS_PER_RUN + 1))
    rows = staged(rows.join(of_group, "same").withColumn("run", run), "shards")
    # One row for each shard and run, so this window is small.
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("place", place).join(offsets, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(read_table(spark, base_dir, "documents"))
