"""Language-model scores by a hashed maximum-entropy model with class factors.

The chance of a word is the chance of its class given the words before it,
times the word's share of its class.  Words are classed by their ending.  The
class chance is a softmax over hashed features of the context: the previous
word, the two previous classes, and the word before the previous one (a skip).
Every task improves the current weights on its own texts in small batches; the
results are averaged by their number of words and sent out for the next pass.
Word counts cover all training texts.  Frequent words are counted off from a
table of bounded size, all others by an exact join.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.llm.words import ASCII_LOWER
from hourtally.plans.workspace import checkpoint_root

CLASSES = 32
FEATURES = 1 << 14
# Words of a training step; passes split the training texts among them.
STEP_WORDS = 4096
PASSES = 2
LEARNING_RATE = 0.3
# Most words in the table that every task holds.
FREQUENT_WORDS = 1 << 19
REMEMBERED_WORDS = 300_000
# Text whose tokens a task holds as arrays at once: for the model, and for counting.
MODEL_BYTES, COUNT_BYTES = 2 << 20, 16 << 20


class _Words(dict):
    """Word to a 64-bit number: its hash, with the class in the lowest bits."""

    def __missing__(self, word: bytes) -> int:
        ending = xxhash.xxh32_intdigest(word.rstrip(b".,;:!?")[-2:]) % CLASSES
        value = (xxhash.xxh3_64_intdigest(word) >> 1) // CLASSES * CLASSES + ending
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


_WORDS = _Words()
# The end of a text is a token that no word can equal.
_END = _WORDS[b" "]


def _slices(batches, text_bytes: int):
    """The same rows in batches of about so many bytes of text, which bounds a task's arrays."""
    for batch in batches:
        ends = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")])
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + text_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in one array, and where each text begins; every text ends in the end token."""
    parts = []
    for text in texts:
        words = (text or b"").translate(ASCII_LOWER).split()
        parts.append(np.append(np.fromiter(map(_WORDS.__getitem__, words), np.int64, len(words)), _END))
    return np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts[:-1]])


def _contexts(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Three feature slots per token, from the tokens before it in the same text."""
    place = np.arange(len(tokens)) - np.repeat(starts, np.diff(np.append(starts, len(tokens))))
    one, two = np.zeros_like(tokens), np.zeros_like(tokens)
    one[1:], two[2:] = tokens[:-1], tokens[:-2]
    one[place < 1] = 0
    two[place < 2] = 0
    mixed = [one * 0x9E3779B97F4A7C1, (one % CLASSES * CLASSES + two % CLASSES + 1) * 0x5851F42D4C957F2D, two * 0x2545F4914F6CDD1D + 99]
    return np.stack([(m.view(np.uint64) >> np.uint64(40)) % np.uint64(FEATURES) for m in mixed]).astype(np.int64)


def _class_chances(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    logits = weights[slots[0]] + weights[slots[1]] + weights[slots[2]]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _trainer(shared):
    def train(batches):
        weights, seen, squares = shared.value.copy(), 0, np.full(FEATURES, 1.0, np.float32)
        for batch in _slices(batches, MODEL_BYTES):
            tokens, starts = _tokens(batch.column("text").to_pylist())
            slots = _contexts(tokens, starts)
            seen += len(tokens)
            for first in range(0, len(tokens), STEP_WORDS):
                at, true = slots[:, first : first + STEP_WORDS], tokens[first : first + STEP_WORDS] % CLASSES
                error = _class_chances(weights, at)
                error[np.arange(len(true)), true] -= 1
                flat = at.ravel()
                order = np.argsort(flat.astype(np.uint16), kind="stable")
                ordered = flat[order]
                borders = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                sums = np.add.reduceat(error[order % len(true)], borders, axis=0)
                changed = ordered[borders]
                squares[changed] += (sums * sums).mean(axis=1)
                weights[changed] -= LEARNING_RATE * sums / np.sqrt(squares[changed])[:, None]
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([(weights * seen).tobytes()], pa.binary())], ["seen", "weights"])

    return train


def _trained(texts: DataFrame) -> np.ndarray:
    """Class weights after every training text has been used once."""
    context = texts.sparkSession.sparkContext
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    for k in range(PASSES):
        mine = texts.where(F.pmod(F.xxhash64("text"), F.lit(PASSES)) == k)
        sums = mine.mapInArrow(_trainer(context.broadcast(weights)), "seen long, weights binary").rdd.map(
            lambda row: (row["seen"], np.frombuffer(row["weights"], np.float32))
        )
        seen, total = sums.treeAggregate((0, np.float32(0)), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]), depth=3)
        if seen:
            weights = (total / seen).reshape(FEATURES, CLASSES).astype(np.float32)
    return weights


def _count(batches):
    for batch in _slices(batches, COUNT_BYTES):
        words, counts = np.unique(_tokens(batch.column("text").to_pylist())[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


def _frequent(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The least count of a table of at most ``FREQUENT_WORDS`` words, and its words in order with their counts."""
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    least, total = 1 << 62, 0
    for step in steps:
        total += step["words"]
        if total > FREQUENT_WORDS:
            break
        least = step["least"]
    table = counts.where(F.col("n") >= least).toPandas().sort_values("word")
    return least, table["word"].to_numpy(np.int64), table["n"].to_numpy(np.int64)


def _scorer(shared):
    def score(batches):
        weights, words, logs, class_logs = shared.value
        for batch in _slices(batches, MODEL_BYTES):
            tokens, starts = _tokens(batch.column("text").to_pylist())
            slots = _contexts(tokens, starts)
            classes = tokens % CLASSES
            chances = np.empty(len(tokens))
            for first in range(0, len(tokens), STEP_WORDS):
                own = classes[first : first + STEP_WORDS]
                chances[first : first + STEP_WORDS] = _class_chances(weights, slots[:, first : first + STEP_WORDS])[np.arange(len(own)), own]
            model = np.log10(np.maximum(chances, 1e-30)) - class_logs[classes]
            distinct, where = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(words, distinct), max(0, len(words) - 1))
            found = (words[at] == distinct) if len(words) else np.zeros(len(distinct), bool)
            known = found[where]
            counted = np.where(found, logs[at], 0.0)[where] if len(words) else np.zeros(len(tokens))
            missing = np.concatenate([[0], np.cumsum(np.add.reduceat((~known).astype(np.int64), starts))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array(np.diff(np.append(starts, len(tokens)))),
                    pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(counted, starts)),
                    pa.array(np.add.reduceat(model, starts)),
                    pa.ListArray.from_arrays(missing.astype(np.int32), tokens[~known]),
                ],
                ["row", "doc_id", "n_tokens", "n_known", "counted", "model", "others"],
            )

    return score


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``training`` marks the rows to learn from.  Tokens are the lower-cased (A-Z)
    words between ASCII white space and one end.  ``score`` is the model's log10
    chance of the whole text; ``base_score`` is that of the smoothed word
    frequencies.  ``n_known`` counts tokens that occur in training texts.  NULL
    text is empty and has only its end.  Repeated rows are scored and counted as
    often as they occur.  Without training rows every word is equally unknown.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    texts = rows.where("learn").select("text")
    counts = texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    classes = counts.groupBy(F.pmod("word", F.lit(CLASSES)).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    tokens, vocabulary = sum(c["n"] for c in classes), sum(c["v"] for c in classes)
    class_logs = np.zeros(CLASSES)
    for c in classes:
        class_logs[c["class"]] = np.log10(c["n"] + c["v"] + 1)
    least, words, numbers = _frequent(counts)
    shared = docs.sparkSession.sparkContext.broadcast((_trained(texts), words, np.log10(numbers + 1.0), class_logs))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _scorer(shared), f"row long, doc_id {kind}, n_tokens long, n_known long, counted double, model double, others array<long>"
    ).checkpoint()
    others = scored.select("row", F.explode("others").alias("word")).join(counts.where(F.col("n") < least), "word")
    others = others.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted"))
    joined = scored.drop("others").join(others, "row", "left").na.fill(0, ["more_known", "more_counted"])
    total = F.col("counted") + F.col("more_counted")
    return joined.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * F.lit(float(np.log10(tokens + vocabulary + 1)))).alias("base_score"), (total + F.col("model")).alias("score"),
    )
