"""Key-level operators: replay checks, first-wins deduplication and record numbering.

A row-at-a-time loop sees every earlier insert before probing the next row.
Set-based, that becomes: count what the target already holds per key, let the
first qualifying row of each new key win, and number the winners in arrival
order.  Hot keys are expected (one key may hold a large share of the rows):
per-key work is always a partial/final aggregation, and joins back to the
rows either include a unique column in the key or read a written table of
keys, which lets Spark split a hot one.  Rows with a NULL key are kept out of
keyed shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions.sizing import join_to_keys, written

# Bits below the partition number in Spark's monotonically increasing ids.
PLACE_BITS = 33
# Up to so many keys are broadcast to the table they are looked up in.
FEW_KEYS = 200_000


def key_counts(df: DataFrame, key: str, out: str) -> DataFrame:
    """``key, out``: rows per non-NULL key (map-side combined before the shuffle)."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(out)))


def counts_of_keys(table: DataFrame, wanted: DataFrame, key: str, out: str) -> DataFrame:
    """``key, out``: rows of ``table`` per key, for at least the keys in ``wanted``.

    ``wanted`` has one row per key and should be a written table.  If it is
    small, it is broadcast, and only rows that have one of its keys are
    shuffled, however large ``table`` is.  Otherwise the counts are as many as
    the keys of ``table``, and are never broadcast: Spark takes one column of a
    compressed file for far smaller than it is in memory.
    """
    if wanted.count() <= FEW_KEYS:
        return key_counts(table.join(F.broadcast(wanted.select(key)), key, "left_semi"), key, out)
    return key_counts(table, key, out).hint("merge")


def reject_replays(valid: DataFrame, staging: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Adds ``staged_count`` and ``replay_status`` (new / duplicate / duplicate_ambiguous).

    Only the target as given counts, not other rows of the same batch.  Ids
    compare exactly.
    """
    wanted = written(valid.filter(F.col(key).isNotNull()).select(key).distinct(), "wanted_keys")
    counts = counts_of_keys(staging.select(key), wanted, key, "staged_count")
    joined = join_to_keys(valid, counts, key, "left") \
        .withColumn("staged_count", F.coalesce("staged_count", F.lit(0)).cast("bigint"))
    status = (F.when(F.col("staged_count") >= 2, F.lit("duplicate_ambiguous"))
              .when(F.col("staged_count") == 1, F.lit("duplicate"))
              .otherwise(F.lit("new")))
    return joined.withColumn("replay_status", status)


def first_valid_wins(df: DataFrame, key: str, order: str, valid: str | None = None,
                     out: str = "accepted") -> DataFrame:
    """Adds ``out``: true on the lowest ``order`` among the key's valid rows.

    The winners are found by an aggregation on ``key`` and joined back on
    ``(key, order)``; ``order`` is unique, so the join spreads even a hot key
    across partitions.  With ``valid`` given, invalid rows never win and do
    not use up the key.
    """
    candidates = df if valid is None else df.filter(F.col(valid))
    winners = (candidates.groupBy(key).agg(F.min(order).alias(order))
               .withColumn(out, F.lit(True)))
    return (df.join(winners, [key, order], "left")
            .withColumn(out, F.coalesce(out, F.lit(False))))


def in_sorted_ranges(df: DataFrame, order: str, ranges: int | None = None) -> DataFrame:
    """``df`` written in ranges of ``order``, each sorted.

    Adds ``_range`` and ``_place``, a row's place in its range from 0.  The
    bounds come from a sample, so ranges are about even however the values
    cluster or leave gaps.
    """
    dealt = df.repartitionByRange(*([ranges] if ranges else []), order).sortWithinPartitions(order)
    # Spark's increasing ids hold the partition above the place of a row in it.
    rows = written(dealt.withColumn("_place", F.monotonically_increasing_id()), "sorted_ranges")
    return rows.withColumns({"_range": F.shiftright("_place", PLACE_BITS),
                             "_place": F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))})


def number_consecutively(df: DataFrame, order: str, start: int, out: str = "id_record",
                         ranges: int | None = None) -> DataFrame:
    """Adds ``out = start + rank by order`` (1-based), consecutive and partition-independent.

    The rows are dealt into ranges of ``order``, sorted and written, once.  A
    row's rank is its place in its range after all rows of the ranges before,
    and only the row count of each range is needed for that.  So whoever reads
    the result neither shuffles nor sorts.  ``order`` must be unique; rows
    where it is NULL get a NULL ``out``.  ``ranges`` defaults to Spark's choice.
    """
    unordered = df.filter(F.col(order).isNull()).withColumn(out, F.lit(None).cast("bigint"))
    placed = in_sorted_ranges(df.filter(F.col(order).isNotNull()), order, ranges)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    numbered = (placed.join(F.broadcast(offsets), "_range")
                .withColumn(out, (F.lit(start + 1) + F.col("_offset") + F.col("_place")).cast("bigint"))
                .drop("_range", "_offset", "_place"))
    return numbered.unionByName(unordered)


def record_id_watermark(*tables: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``last_id``: the highest ``id_record`` ever used, or 0.

    Taken over every table that holds ids, plus a stored mark from earlier
    runs, because purges and archiving can lower the maximum of any one table.
    """
    parts = [t.select(F.max("id_record").alias("m")) for t in tables]
    if stored is not None:
        parts.append(stored.select(F.max("last_id").alias("m")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.agg(F.coalesce(F.max("m"), F.lit(0)).cast("bigint").alias("last_id"))
