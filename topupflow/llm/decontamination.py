"""Documents that contain benchmark items, found by BM25 with block-max WAND.

The test items are indexed, and every passage of every document is a query.
An item's BM25 score is divided by the score it gets from its own text, so one
threshold suits short and long items.  Items lie in blocks, and for each word
the index knows its greatest score in each block.  The sum over the words of a
passage bounds all scores in a block; only blocks whose bound reaches the
threshold are opened and scored exactly.  These bounds are computed for many
passages at a time.  A retrieved item counts as leaked if both its question
and its answer overlap with the passage, by three-word sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import read_table, staged, text_bytes

MIN_SCORE = 0.5
MIN_OVERLAP = 0.5
SEQUENCE_WORDS = 3
BLOCK_ITEMS = 4
# Items indexed and sent to the executors together; more items mean more scans of the documents.
ITEMS_PER_INDEX = 1000
K1, B = 1.2, 0.75

_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_FOLD).split()


def _sequences(words: list[bytes]) -> set[tuple]:
    size = min(SEQUENCE_WORDS, len(words))
    return set(zip(*(words[k:] for k in range(size)))) if size else set()


@dataclass
class ItemStatistics:
    """Of all items with words: how many, their mean and greatest length, and how many have each word."""

    count: int
    mean_size: float
    longest: int
    frequency: dict[bytes, int]


class ItemIndex:
    """BM25 index of test items, given as ``(item id, question, answer)``.

    If they are a part of all items, ``statistics`` describes all, so that an
    item scores the same in any part.
    """

    def __init__(self, items: list[tuple], statistics: ItemStatistics | None = None):
        parts = [(i, words_of(question or ""), words_of(answer or "")) for i, question, answer in items]
        parts = [p for p in parts if p[1] or p[2]]
        self.ids = [i for i, _, _ in parts]
        self.parts = [[_sequences(q), _sequences(a)] for _, q, a in parts]
        texts = [Counter(q + a) for _, q, a in parts]
        sizes = np.array([sum(t.values()) for t in texts], float)
        if statistics is None:
            statistics = ItemStatistics(len(texts), sizes.mean() if len(texts) else 1.0, int(sizes.max(initial=1)),
                                        Counter(word for t in texts for word in t))
        self.longest, frequency = statistics.longest, statistics.frequency
        self.terms = {word: k for k, word in enumerate(sorted(frequency))}
        # Postings of each block: for a term, the scores of the items that have it.
        self.blocks: list[dict[int, list[tuple[int, float]]]] = [{} for _ in range(-(-len(parts) // BLOCK_ITEMS))]
        self.greatest = np.zeros((len(self.terms) + 1, len(self.blocks)), np.float32)
        for item, text in enumerate(texts):
            score = {}
            for word, count in text.items():
                rarity = np.log(1 + (statistics.count - frequency[word] + 0.5) / (frequency[word] + 0.5))
                damped = count + K1 * (1 - B + B * sizes[item] / statistics.mean_size)
                score[self.terms[word]] = rarity * count * (K1 + 1) / damped
            own = sum(score.values())
            block = item // BLOCK_ITEMS
            for term, value in score.items():
                self.blocks[block].setdefault(term, []).append((item, value / own))
                self.greatest[term, block] = max(self.greatest[term, block], value / own)

    def leaks(self, words: list[bytes]) -> dict[int, tuple[float, float, float]]:
        """Items leaked into a text: their best score, and how much of question and answer it has.

        Passages are twice as long as the longest item and start that item's
        length apart, so every copy lies whole in one of them.
        """
        terms = np.fromiter(map(self.terms.get, words, [-1] * len(words)), np.int64, len(words))
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return {}
        # Each term counts once in a stretch of text, however often it occurs.
        stretch, term = np.divmod(np.unique(at // self.longest * len(self.terms) + terms[at]), len(self.terms))
        first = np.flatnonzero(np.diff(stretch, prepend=-1))
        bounds = np.zeros((stretch[-1] + 2, len(self.blocks)), np.float32)
        bounds[stretch[first]] = np.add.reduceat(self.greatest[term], first)
        bounds = bounds[:-1] + bounds[1:]
        found: dict[int, tuple[float, float, float]] = {}
        for start, block in zip(*np.nonzero(bounds >= MIN_SCORE - 1e-4)):
            passage = slice(start * self.longest, (start + 2) * self.longest)
            scores = Counter()
            for term in set(terms[passage].tolist()):
                for item, score in self.blocks[block].get(term, ()):
                    scores[item] += score
            close = [item for item, score in scores.items() if score >= MIN_SCORE]
            if not close:
                continue
            here = _sequences_in(words[passage])
            for item in close:
                overlaps = [len(part & here[min(map(len, part))]) / len(part) if part else 1.0
                            for part in self.parts[item]]
                if min(overlaps) >= MIN_OVERLAP:
                    found[item] = max(found.get(item, (0.0,)), (min(scores[item], 1.0), *overlaps))
        return found


def _sequences_in(words: list[bytes]) -> dict[int, set[tuple]]:
    """All sequences of a passage by length."""
    return {size: set(zip(*(words[k:] for k in range(size)))) for size in range(1, SEQUENCE_WORDS + 1)}


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items that are one text as question and answer: its first and second half, by words."""
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    half = F.ceil(F.size(words) / 2).cast("int")
    return benchmark.filter(F.size(words) > 0).select(
        "item_id", F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
        F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Part, length and different words of each item that has words."""
    for batch in batches:
        rows = [(r["part"], words_of(r["question"] or "") + words_of(r["answer"] or "")) for r in batch.to_pylist()]
        rows = [(part, len(words), sorted(set(words))) for part, words in rows if words]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.list_(pa.binary()))], ["part", "size", "words"])


def _indexes(items: DataFrame) -> Iterator:
    """Broadcast indexes that together hold all items."""
    parts = -(-items.count() // ITEMS_PER_INDEX)
    items = items.select("item_id", "question", "answer").distinct().withColumn(
        "part", F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)))
    if parts > 1:
        sizes = staged(items.mapInArrow(_item_words, "part long, size long, words array<binary>"), "decontamination")
        count, mean_size, longest = sizes.agg(F.count("*"), F.avg("size"), F.max("size")).first()
        words = sizes.select("part", F.explode("words").alias("word"))
        frequency = staged(words.groupBy("word").count(), "decontamination")
    for part in range(parts):
        rows = items.filter(F.col("part") == part).drop("part").orderBy("item_id", "question", "answer").collect()
        statistics = None
        if parts > 1:
            own = frequency.join(words.filter(F.col("part") == part), "word", "left_semi").collect()
            statistics = ItemStatistics(count, mean_size or 1.0, longest or 1, {bytes(r["word"]): r["count"] for r in own})
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], statistics))


def leaked_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Every document and test item that it contains.

    ``items`` has ``item_id``, ``question`` and ``answer``.  Returns
    ``doc_id``, ``item_id``, ``score`` (1 for the whole item),
    ``question_overlap`` and ``answer_overlap``.  NULL and empty texts contain
    nothing, and an item without words is in no document.  Repeated documents
    each get their rows.  Other columns are ignored.
    """
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((documents, "doc_id"), (items, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    texts = documents.select("doc_id", text_bytes().alias("text"))
    found = documents.sparkSession.createDataFrame([], schema)
    for index in _indexes(items):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(at, index.value.ids[item], *values) for at, text in enumerate(batch.column(1))
                        for item, values in index.value.leaks(words_of(text.as_py().decode("utf-8", "replace"))).items()]
                if rows:
                    at, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, columns)],
                                                     ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.unionAll(texts.mapInArrow(search, schema))
    return found


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that contain a test item; columns stay as they are."""
    for index in _indexes(items):

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
                yield batch.filter(pa.array([not index.value.leaks(words_of(t or "")) for t in texts], pa.bool_()))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return leaked_items(read_table(spark, base_dir, "documents"), split_items(read_table(spark, base_dir, "benchmark")))
