"""Toxic texts by a linear classifier over character n-grams.

Each n-gram is a feature scaled by its naive Bayes log-count ratio, which says
how much more often toxic texts have it than others.  A logistic regression on
these scaled features, trained in numpy, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import held_out, read_table, staged, text_blocks, text_bytes, with_memory_released

GRAM_SIZES = (4, 5, 6)
HASH_BITS = 21
# Training takes at most so many labelled texts, chosen by a hash of their id.
TRAINING_TEXTS = 20_000
# The n-grams that tell the classes apart best; others do not count.
FEATURES = 6000
TOXIC_FROM = 0.3
# Text bytes handled at a time; the arrays for them take about a hundred times as much memory.
SCORED_BYTES = 1 << 18

# Letters in lower case; white space, ASCII punctuation and control characters all as a space.
_FOLD = np.frombuffer(bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
                            for b in range(256)), np.uint8)


@dataclass
class NgramClassifier:
    """Weight of each hashed n-gram, most of them zero."""

    weights: np.ndarray
    bias: float


def gram_hashes(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Hashed n-grams at each offset of a block of texts, an array per size.

    Texts are set apart by spaces, so that no n-gram touches two of them.
    """
    gap = max(GRAM_SIZES)
    spaced = np.full(len(data) + gap * len(starts), 32, np.uint8)
    text = np.repeat(np.arange(1, len(starts)), np.diff(starts))
    spaced[np.arange(len(data)) + gap * text] = _FOLD[data]
    gram, size = spaced.astype(np.uint64), 1
    for wanted in GRAM_SIZES:
        while size < wanted:
            gram = (gram[:-1] << np.uint64(8)) | spaced[size:]
            size += 1
        yield (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)


def chosen_grams(data: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts of a block have which of the ``wanted`` n-grams, each pair once."""
    gap = max(GRAM_SIZES)
    begin = starts[:-1] + gap * np.arange(len(starts) - 1)
    pairs = []
    for grams in gram_hashes(data, starts):
        at = np.flatnonzero(wanted[grams])
        text = np.maximum(np.searchsorted(begin, at + gap - 1, "right") - 1, 0)
        pairs.append((text << HASH_BITS) | grams[at].astype(np.int64))
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def fit(texts: np.ndarray, features: np.ndarray, toxic: np.ndarray, ratios: np.ndarray,
        rounds: int = 300, decay: float = 3e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam; ``texts[i]`` has feature ``features[i]``.  Returns weights and bias."""
    weights, share = np.zeros(len(ratios) + 1), toxic.mean()
    weights[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        scaled = (weights[:-1] * ratios)[features]
        error = 1 / (1 + np.exp(-np.bincount(texts, scaled, len(toxic)) - weights[-1])) - toxic
        gradient = np.append(np.bincount(features, error[texts], len(ratios)) * ratios, error.sum()) / len(toxic)
        gradient[:-1] += decay * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        weights -= 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights[:-1] * ratios, float(weights[-1])


def train_on_labels(documents: DataFrame, labels: DataFrame) -> NgramClassifier:
    """Train on up to ``TRAINING_TEXTS`` labelled texts that are not held out.

    NULL labels do not count.  With no labels, or labels of one class only,
    every text gets the same score.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = (known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    sample = staged(documents.select("doc_id", text_bytes().alias("text"))
                    .join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "toxicity")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    none = np.zeros(1 << HASH_BITS, np.float32)
    if len(totals) < 2:
        return NgramClassifier(none, 9.0 if 1 in totals else -9.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts of each class an n-gram occurs."""
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        every = np.ones(1 << HASH_BITS, bool)
        for rows, data, starts in text_blocks(batches, max_bytes=SCORED_BYTES):
            text, gram = chosen_grams(data, starts, every)
            np.add.at(counts, (rows.column(0).to_numpy()[text], gram), 1)
        gram = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(counts[0, gram]), pa.array(counts[1, gram])],
                                         ["gram", "clean", "toxic"])

    counted = sample.mapInArrow(with_memory_released(count), "gram long, clean int, toxic int").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("clean + toxic >= 5")
    in_toxic = (F.col("toxic") + 1) / (totals[1] + 2)
    in_clean = (F.col("clean") + 1) / (totals[0] + 2)
    ratio = F.log(in_toxic / in_clean)
    best = (counted.select("gram", ratio.alias("ratio"), ((in_toxic - in_clean) * ratio).alias("gain"))
            .orderBy(F.desc("gain"), "gram").limit(FEATURES).toPandas().sort_values("gram"))
    index = np.full(1 << HASH_BITS, -1, np.int32)
    index[best["gram"]] = np.arange(len(best))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches, max_bytes=SCORED_BYTES):
            text, gram = chosen_grams(data, starts, index >= 0)
            found = np.split(index[gram].astype(np.int16), np.searchsorted(text, np.arange(1, rows.num_rows)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([f.tobytes() for f in found])],
                                             ["toxic", "grams"])

    rows = sample.mapInArrow(with_memory_released(vectors), "toxic int, grams binary").orderBy("toxic", "grams").toArrow()
    found = [np.frombuffer(g, np.int16) for g in rows["grams"].to_pylist()]
    texts = np.repeat(np.arange(len(found)), [len(f) for f in found])
    weights, bias = fit(texts, np.concatenate(found), rows["toxic"].to_numpy().astype(float),
                        best["ratio"].to_numpy())
    none[best["gram"]] = weights
    return NgramClassifier(none, bias)


def score_block(classifier: NgramClassifier, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The chance that each text of a block is toxic."""
    text, gram = chosen_grams(data, starts, classifier.weights != 0)
    total = np.bincount(text, classifier.weights[gram], len(starts) - 1) + classifier.bias
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def toxicity_scores(documents: DataFrame, classifier: NgramClassifier) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``, 1
    from a score of 0.3.  NULL and empty texts get the score of a text
    without any known n-gram.  Each repeated row gets a row; other columns
    are ignored.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches, max_bytes=SCORED_BYTES):
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1),
                                              pa.array(score_block(broadcast.value, data, starts))],
                                             ["doc_id", "held_out", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", held_out().alias("held_out"), text_bytes().alias("text")).mapInArrow(
        with_memory_released(score), f"doc_id {id_type}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(documents: DataFrame, classifier: NgramClassifier) -> DataFrame:
    """``documents`` without the toxic ones; columns stay as they are."""
    broadcast = documents.sparkSession.sparkContext.broadcast(classifier)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).fill_null("").cast(pa.binary())
            blocks = text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=SCORED_BYTES)
            scores = [score_block(broadcast.value, data, starts) for _, data, starts in blocks]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < TOXIC_FROM))

    return documents.mapInArrow(with_memory_released(keep), documents.schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    return toxicity_scores(documents, train_on_labels(documents, read_table(spark, base_dir, "labels")))
