"""Text quality by logistic regression over hashed word n-grams.

A text becomes a sparse vector: counts of its words, pairs of neighbouring
words, word shapes and pairs of neighbouring shapes, hashed into a fixed number
of slots and scaled to length one.  A shape writes a word's letters as ``a`` or ``A`` and its digits as ``0``
and keeps other signs; a word that repeats the one before has a shape of its
own.  The model is trained by follow-the-regularised-leader updates, one text
at a time, on a bounded sample of labelled texts.  A score is one sparse dot
product, computed wherever the texts lie.
"""

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1 << 20
# Labelled texts used for training, and their bytes in all; they are read by one task.
TRAINING_TEXTS, TRAINING_BYTES = 16_000, 128 << 20
EPOCHS = 4
LEARNING_RATE, SMOOTHING, L1, L2 = 0.6, 1.0, 0.01, 0.05
REMEMBERED_WORDS = 200_000
# Texts that a task copies out of an Arrow batch at once when it scores them.
SCORED_TEXTS = 500
_SHAPES = bytes.maketrans(
    bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("0"), ord("9") + 1)) + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)
_RUNS = re.compile(rb"([aA0])\1+")


class _WordFeatures(dict):
    """Word to its hash (upper half) and its shape's hash (lower half)."""

    def __missing__(self, word: bytes) -> int:
        shape = _RUNS.sub(rb"\1", word.translate(_SHAPES))
        value = xxhash.xxh32_intdigest(word) << 32 | xxhash.xxh32_intdigest(shape, 1)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


_FEATURES = _WordFeatures()


def text_vector(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text; slot 0 is the constant term, alone for texts without words."""
    words = (text or b"").split()
    both = np.fromiter(map(_FEATURES.__getitem__, words), np.uint64, len(words))
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    if len(words) > 1:
        shape[1:][both[1:] == both[:-1]] = 7
    pairs = [(x[:-1] * np.uint64(0x9E3779B1) + x[1:] * np.uint64(0x85EBCA77)) >> np.uint64(7) for x in (shape, word)]
    slots, counts = np.unique(np.concatenate([word, shape, *pairs]) % np.uint64(SLOTS - 1) + np.uint64(1), return_counts=True)
    values = np.sqrt(counts)
    values /= max(1.0, np.sqrt((values * values).sum()))
    return np.concatenate([[0], slots]).astype(np.int32), np.concatenate([[1.0], values]).astype(np.float32)


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _train(batches):
    examples = [(text_vector(t), y) for b in batches for t, y in zip(b.column("text").to_pylist(), b.column("label").to_pylist(), strict=True)]
    z, n, weights = np.zeros(SLOTS), np.zeros(SLOTS), np.zeros(SLOTS)
    shrunk = lambda at: np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((SMOOTHING + np.sqrt(n[at])) / LEARNING_RATE + L2))
    for _ in range(EPOCHS):
        for (slots, values), label in examples:
            current = shrunk(slots)
            gradient = (_sigmoid(current @ values) - label) * values
            z[slots] += gradient - (np.sqrt(n[slots] + gradient**2) - np.sqrt(n[slots])) / LEARNING_RATE * current
            n[slots] += gradient**2
    weights[:] = shrunk(slice(None))
    _FEATURES.clear()
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Weights learnt from a sample of the labelled documents, chosen by a hash of their ids.

    The sample has at most ``TRAINING_TEXTS`` texts, and of these as many as fit
    into ``TRAINING_BYTES`` one after another.

    ``labels`` has ``id_col`` and ``label_col`` (1 or 0; other rows are ignored).
    Without any labelled document all weights are zero and every score is 0.5.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
    chosen = F.broadcast(usable.orderBy(F.xxhash64("_id"), "label").limit(TRAINING_TEXTS))
    sample = docs.join(chosen, docs[id_col] == F.col("_id")).select("_id", F.col(text_col).cast("binary").alias("text"), "label")
    order = [F.xxhash64("_id"), F.col("label"), F.xxhash64("text")]
    sample = sample.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES).orderBy(*order).limit(TRAINING_TEXTS)
    # The limit leaves one partition; the window and the training stay in it.
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy("_order", "label", "_text").rowsBetween(Window.unboundedPreceding, 0))
    sample = sample.select("text", "label", F.xxhash64("_id").alias("_order"), F.xxhash64("text").alias("_text"))
    learnt = sample.withColumn("_size", size).where(F.col("_size") <= TRAINING_BYTES).select("text", "label").mapInArrow(_train, "weights binary").first()
    return np.frombuffer(learnt["weights"], np.float32) if learnt else np.zeros(SLOTS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) per row: the chance of label 1 from the text alone.  NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        for batch in (b.slice(k, SCORED_TEXTS) for b in batches for k in range(0, b.num_rows, SCORED_TEXTS)):
            scores = []
            for text in batch.column("text").to_pylist():
                slots, values = text_vector(text)
                scores.append(float(_sigmoid(shared.value[slots] @ values)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
        _FEATURES.clear()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def drop_low_quality(docs: DataFrame, weights: np.ndarray, least: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    low = score_quality(docs, weights, id_col, text_col).where(F.col("score") < least).select(F.col("doc_id").alias("_low")).distinct()
    return docs.join(low, docs[id_col] == F.col("_low"), "left_anti")
