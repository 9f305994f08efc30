"""Near-duplicate documents by SimHash, searched through a Gray-ordered hierarchical index.

A fingerprint sums up a text in 64 bits, and near copies differ in few of
them.  Fingerprints are sorted by their rank in Gray code, where neighbours
differ little, and packed into a tree.  Each tree node keeps the bits that all
fingerprints below it share.  Two nodes are compared through those bits alone:
too many differences drop every pair below them at once, and few enough
possible differences link every pair at once.

To spread the search, the bits are cut into one block more than the allowed
difference.  Two linked fingerprints then agree in a whole block, so each
pattern of a block is an upper node that one task can search alone.  The same
holds for the other bits inside a node, so a node with too many fingerprints
is cut again in the same way, until none is larger than a task should hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import read_table, staged, text_bytes, unused_name
from topupflow.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

FANOUT = 8
# Pairs of nodes compared at a time.
PAIR_CHUNK = 1 << 18
# An upper node with more codes than this is cut by further bits.
NODE_CODES = 1 << 20
# A task searches so many codes at a time, or one node if that has more.
SEARCH_CODES = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: A-Z in lower case, words split at ASCII white space.

    A bit is 1 if more than half of the shingle hashes have it.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with the fingerprint of ``text`` in a new long column."""

    @F.pandas_udf("long")
    def of_texts(texts):
        return texts.map(lambda t: np.uint64(fingerprint(t, shingle_words)).astype(np.int64))

    return documents.withColumn(column, of_texts(text_bytes()))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the binary reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The tree over sorted codes, leaves first: shared bit values and the mask of shared bits."""
    ones, zeros = codes, ~codes
    levels = [(ones, ones | zeros)]
    while len(ones) > FANOUT:
        starts = np.arange(0, len(ones), FANOUT)
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        levels.append((ones, ones | zeros))
    return levels


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``root`` points every code to its group's first."""
    while True:
        ra, rb = root[a], root[b]
        if (ra == rb).all():
            return
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root[:] = up


def linked_groups(codes: np.ndarray, max_bits: int, same: int = 0) -> np.ndarray:
    """Group distinct codes that links of at most ``max_bits`` differing bits connect.

    Only pairs that agree in the bits of ``same`` count.  Returns, for each
    code, the index of a code that stands for its group.
    """
    same = np.uint64(same)
    order = np.lexsort((gray_rank(codes & ~same), gray_rank(codes & same)))
    levels = _levels(codes[order])
    root = np.arange(len(codes))
    top = np.triu_indices(len(levels[-1][0]))
    work = [(len(levels) - 1, *top)]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIR_CHUNK:
            work += [(level, a[PAIR_CHUNK:], b[PAIR_CHUNK:])]
            a, b = a[:PAIR_CHUNK], b[:PAIR_CHUNK]
        ones, mask = levels[level]
        both = mask[a] & mask[b]
        differ = (ones[a] ^ ones[b]) & both
        near = (np.bitwise_count(differ) <= max_bits) & (differ & same == 0)
        a, b, both, differ = a[near], b[near], both[near], differ[near]
        all_near = (np.bitwise_count(differ | ~both) <= max_bits) & (~both & same == 0)
        if all_near.any():
            # Every code below a is linked to every code below b: join both runs to one code.
            width = FANOUT ** level
            low = np.stack([a[all_near], b[all_near]]) * width
            high = np.minimum(low + width, len(codes))
            size = (high - low).ravel()
            member = np.repeat(low.ravel() - np.cumsum(size) + size, size) + np.arange(size.sum())
            _merge(root, member, np.repeat(np.concatenate([low[0], low[0]]), size))
        if level:
            a, b = a[~all_near], b[~all_near]
            if not len(a):
                continue
            below = len(levels[level - 1][0])
            step = np.arange(FANOUT)
            a = (a[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            b = (b[:, None, None] * FANOUT + step + 0 * step[:, None]).ravel()
            keep = (a <= b) & (b < below)
            work.append((level - 1, a[keep], b[keep]))
    group = np.empty(len(codes), np.int64)
    group[order] = order[root]
    return group


def _finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with one part more of the bits that it leaves free, for each of ``parts`` even parts."""
    free = [1 << k for k in range(64) if not mask >> k & 1]
    edges = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(free[low:high]) for low, high in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return int(np.uint64(mask).astype(np.int64))


def upper_nodes(codes: DataFrame, max_bits: int, node_codes: int = NODE_CODES) -> DataFrame:
    """``code, mask, pattern``: the nodes to search, where codes share the bits of ``mask``.

    Two codes that differ in at most ``max_bits`` bits meet in one node or
    more.  No node has more than ``node_codes`` codes, which must be at least
    ``2 ** max_bits``.  ``codes`` has one long column of distinct values.
    """
    inside = codes.select(F.col(codes.columns[0]).alias("code"), F.lit(0).cast("long").alias("mask"))
    masks, small = [0], []
    while True:
        finer = {m: _finer_masks(m, max_bits + 1) for m in masks}
        choice = F.create_map(*[c for m, into in finer.items() for c in (
            F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(i)).cast("long") for i in into]))])
        nodes = (inside.select("code", F.explode(choice[F.col("mask")]).alias("mask"))
                 .withColumn("pattern", F.col("code").bitwiseAND(F.col("mask"))))
        large = staged(nodes.groupBy("mask", "pattern").count().filter(F.col("count") > node_codes)
                       .select("mask", "pattern"), "simhash")
        # As many masks as blocks at first, and that many more from each for every further cut.
        masks = [int(np.int64(r[0]).astype(np.uint64)) for r in large.select("mask").distinct().collect()]
        if not masks:
            small.append(nodes)
            return reduce(DataFrame.unionAll, small)
        small.append(nodes.join(large, ["mask", "pattern"], "left_anti").select("code", "mask", "pattern"))
        inside = staged(nodes.join(large, ["mask", "pattern"], "left_semi").select("code", "mask"), "simhash")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, node_codes: int = NODE_CODES,
                      search_codes: int = SEARCH_CODES) -> DataFrame:
    """Links that connect all distinct fingerprints differing in at most ``max_bits`` bits.

    ``fingerprints`` has one long column of distinct values.  Each node gives
    at most one link for each of its codes, never all pairs of a group.  A
    task holds ``search_codes`` codes or one node of :func:`upper_nodes`.
    """

    def links(codes: np.ndarray, masks: np.ndarray) -> Iterator[pa.RecordBatch]:
        for mask in np.unique(masks):
            own = codes[masks == mask]
            group = linked_groups(own, max_bits, int(mask))
            linked = group != np.arange(len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[linked].view(np.int64)), pa.array(own[group[linked]].view(np.int64))], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = masks = np.empty(0, np.uint64)
        for batch in batches:
            codes, masks = (np.concatenate([held, column.to_numpy().view(np.uint64)])
                            for held, column in zip((codes, masks), batch.columns))
            if len(codes) > search_codes:
                # The last node may go on in the next batch.
                last = (masks == masks[-1]) & ((codes ^ codes[-1]) & masks[-1] == 0)
                whole = len(codes) - int(last.sum())
                yield from links(codes[:whole], masks[:whole])
                codes, masks = codes[whole:], masks[whole:]
        yield from links(codes, masks)

    nodes = upper_nodes(fingerprints, max_bits, node_codes)
    return (nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
            .select("code", "mask").mapInArrow(search, "a long, b long"))


def _components(prints: DataFrame, fp: str, member: str) -> DataFrame:
    """The smallest ``member`` in reach of each distinct fingerprint, as ``(fp, first)``."""
    distinct = staged(prints.groupBy(fp).agg(F.min(member).alias("first")), "simhash")
    roots = staged(component_roots(fingerprint_links(distinct.select(fp))), "simhash")
    rooted = staged(distinct.join(roots, distinct[fp] == roots["node"], "left").select(
        fp, "first", F.coalesce("root", fp).alias("root")), "simhash")
    first = staged(rooted.groupBy("root").agg(F.min("first").alias("first")), "simhash")
    return staged(rooted.select(fp, "root").join(first, "root").select(fp, "first"), "simhash")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint and component.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id in reach over links of at most three bits.  NULL and
    empty texts have fingerprint zero and are linked like any other.
    Repeated rows each get a row.  A NULL doc_id keeps its row, but never
    names a component that has another id.  Other columns are ignored.
    """
    prints = staged(with_fingerprints(documents.select("doc_id", "text"), "fp").select("doc_id", "fp"), "simhash")
    found = _components(prints, "fp", "doc_id")
    return prints.join(found, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each component: the smallest doc_id, NULL last.

    Of repeated rows with that doc_id one stays.  Columns stay as they are.
    """
    fp, row = unused_name(documents, "simhash_fp"), unused_name(documents, "simhash_row")
    kept = staged(with_fingerprints(documents, fp).withColumn(row, F.monotonically_increasing_id()), "simhash")
    prints = kept.select(F.col(fp).alias("fp"),
                         F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row")).alias("member"))
    winners = _components(prints, "fp", "member").select(F.col("first.row").alias(row)).distinct()
    return kept.join(winners, row, "left_semi").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
