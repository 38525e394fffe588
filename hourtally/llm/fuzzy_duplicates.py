"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments.  Of two differing bits at
least one segment has none, and of the others the next one round has one at
most.  So each fingerprint gets keys of a whole segment and the codeword near
the next one.  In the perfect binary Golay code every 23-bit word lies within
three bits of exactly one codeword; of two words one bit apart, that codeword
of the first lies within four bits of the second.  One side of the join
therefore has the nearest codeword only, the other the one to six codewords
within four bits, and every pair meets.

Keys shared by very many fingerprints are not expanded into pairs.  Their
fingerprints are linked through the words one bit away from them: two
fingerprints at most two bits apart have such a word in common.
"""

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import connected_components
from hourtally.llm.words import ASCII_LOWER
from hourtally.plans.workspace import checkpoint_root

SEED = 42
# Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0xC75
CODE_BITS, CHECK_BITS = 23, 11
# Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Fingerprints with the same key that are still compared pair by pair.
PAIRED = 256
# Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Bits set in over half the hashes of all shingles, repeats included; 0 without words."""
    words = (text or b"").translate(ASCII_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for k in range(0, count, COUNTED):
        ones += np.unpackbits(hashes[k : k + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def build(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    return build


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each upper half, and per remainder the errors of at most four bits, smallest first (-1: none)."""
    bits = [1 << k for k in range(CHECK_BITS)]
    while len(bits) < CODE_BITS:
        last = bits[-1] << 1
        bits.append(last ^ GENERATOR if last >> CHECK_BITS else last)
    upper = np.zeros(1 << (CODE_BITS - CHECK_BITS), np.int64)
    for k in range(CODE_BITS - CHECK_BITS):
        upper[1 << k : 2 << k] = upper[: 1 << k] ^ bits[CHECK_BITS + k]
    errors = np.full((1 << CHECK_BITS, 6), -1, np.int64)
    used = np.zeros(1 << CHECK_BITS, int)
    for weight in range(5):
        for places in combinations(range(CODE_BITS), weight):
            remainder = 0
            for k in places:
                remainder ^= bits[k]
            errors[remainder, used[remainder]] = sum(1 << k for k in places)
            used[remainder] += 1
    return upper, errors


def codewords(values: np.ndarray) -> np.ndarray:
    """Six columns of codeword indices within four bits of each 23-bit value: the nearest first, -1 for none."""
    upper, errors = _golay_tables()
    wrong = errors[upper[values >> CHECK_BITS] ^ (values & ((1 << CHECK_BITS) - 1))]
    return np.where(wrong < 0, -1, (values[:, None] ^ wrong) >> CHECK_BITS)


def _keys(batches):
    """(nearest, key) rows: a whole segment together with a codeword near the next segment."""
    for batch in batches:
        bits = batch.column("bits").to_numpy().view(np.uint64)
        parts = [((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
        for k, whole in enumerate(parts):
            near = codewords(parts[(k + 1) % 3])
            row, column = np.nonzero(near >= 0)
            keys = ((k << 22 | whole[row]) << 12) | near[row, column]
            kept = [batch.column(c).take(pa.array(row)) for c in ("node", "bits")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(column == 0), pa.array(keys)], ["node", "bits", "nearest", "key"])


def _links(classes: DataFrame) -> DataFrame:
    """(a, b): enough pairs of nodes with fingerprints at most two bits apart to join all that are."""
    entries = classes.mapInArrow(_keys, "node long, bits long, nearest boolean, key long").checkpoint()
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > PAIRED).select("key").checkpoint()
    few = entries.join(crowded, "key", "left_anti")
    x, y = few.where("nearest").alias("x"), few.alias("y")
    pairs = x.join(y, F.expr("x.key = y.key and x.node <> y.node and bit_count(x.bits ^ y.bits) <= 2")).selectExpr("x.node as a", "y.node as b")
    many = entries.join(crowded, "key", "left_semi").select("node", "bits").distinct()
    around = many.select("node", F.explode(F.expr("concat(array(bits), transform(sequence(0, 63), k -> bits ^ shiftleft(1L, k)))")).alias("word"))
    middles = around.groupBy("word").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z").select("word", "a")
    return pairs.union(around.join(middles, "word").where("a <> node").select("a", "node"))


def fuzzy_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per input row.

    Documents are linked when their fingerprints differ in two bits or fewer;
    ``component_id`` is the smallest id reachable over links.  ``fingerprint``
    has 16 lower-case hexadecimal digits.  Texts that are NULL or hold no words
    have fingerprint zero and are linked like any other; a text with fewer words
    than a shingle is one shingle.  A row with a NULL id belongs to the component
    of its fingerprint, NULL if no other row is in it.  Other columns are ignored,
    whatever their names; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    prints = texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long").checkpoint()
    classes = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    # Two rows may repeat an id with different texts; they are one node then.
    parts = connected_components(_links(classes), "a", "b")
    found = classes.join(parts, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
