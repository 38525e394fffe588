"""Spelling variants: words one inserted, deleted or replaced letter apart.

Words are compared through an index of variable-length grams.  A dictionary
holds the grams that are frequent among the distinct words; every position of
a word gives the shortest gram starting there that is not frequent, so common
beginnings get longer grams and no list of words grows very long.

One edit only touches the grams that span the edited letter.  The largest such
number, known for each word, bounds how many grams two near words can fail to
share.  With all grams in one fixed order, rare ones first, it is therefore
enough to merge the lists of each word's first grams, one more than that bound:
two near words always meet on one of them.  Pairs that meet are then verified.
"""

from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.plans.workspace import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
# Words that may share a gram before it is extended, and the most grams of the dictionary.
LIST_WORDS = 64
DICTIONARY_GRAMS = 1 << 18
# Distinct words counted in a task before it passes them on.
COUNTED_WORDS = 500_000


def _letter_table() -> bytes:
    """Latin-1 bytes: letters stay, A-Z lower-cased, all else becomes a space."""
    table = bytearray(b" " * 256)
    for b in range(256):
        if 0xC0 <= b or ord("a") <= b <= ord("z"):
            table[b] = b
        elif ord("A") <= b <= ord("Z"):
            table[b] = b + 32
    return bytes(table)


_LETTER_TABLE = _letter_table()


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of letters, A-Z lower-cased, one Latin-1 byte for each letter."""
    return (text or "").encode("latin-1", "replace").translate(_LETTER_TABLE).split()


def _word_counts(batches):
    counts = Counter()
    flush = lambda: pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(letter_runs(text))
        if len(counts) > COUNTED_WORDS:
            yield flush()
            counts.clear()
    yield flush()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): occurrences of each run of letters in all texts; NULL texts have none."""
    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_word_counts, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _marked(word: str) -> bytes:
    """The word in Latin-1 between a start and an end mark."""
    return b"^" + word.encode("latin-1") + b"$"


def _all_grams(batches):
    for batch in batches:
        counts = Counter()
        for word in map(_marked, batch.column("word").to_pylist()):
            for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                counts.update(word[k : k + size] for k in range(len(word) - size + 1))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["gram", "n"])


def frequent_grams(words: DataFrame) -> dict[bytes, int]:
    """The dictionary: grams on longer lists than ``LIST_WORDS``, ``DICTIONARY_GRAMS`` at most.

    All grams together occur ``total`` times, so no more than ``DICTIONARY_GRAMS``
    of them can occur more often than ``total / DICTIONARY_GRAMS`` times.
    """
    grams = words.mapInArrow(_all_grams, "gram binary, n long").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    total = grams.agg(F.sum("n")).first()[0] or 0
    return {bytes(r["gram"]): r["n"] for r in grams.where(F.col("n") > max(LIST_WORDS, total / DICTIONARY_GRAMS)).collect()}


def variable_grams(word: bytes, frequent: dict[bytes, int], longest: int) -> tuple[list[bytes], int]:
    """The gram at each position of a marked word, and how many of them one edit can affect at most."""
    size, grams, affected = len(word), [], [0] * len(word)
    for start in range(size - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < size and end - start < longest and word[start:end] in frequent:
            end += 1
        grams.append(word[start:end])
        for k in range(start, end):
            affected[k] += 1
    return grams, max(affected[1:-1])


def _list_entries(shared, longest: int, least_length: int):
    """Entries of each word on the lists of its first grams.

    Near words differ by one letter in length at most, so lists are kept apart by
    the length of the shorter word: a word is on those of its own length, and as
    the ``longer`` one on those of the length below.
    """

    def entries(batches):
        frequent = shared.value
        for batch in batches:
            rows, keys, longer, letters = [], [], [], []
            for row, word in enumerate(map(_marked, batch.column("word").to_pylist())):
                grams, affected = variable_grams(word, frequent, longest)
                seen, ordered = Counter(), []
                for gram in grams:
                    # A gram's second place in a word counts as another gram.
                    seen[gram] += 1
                    ordered.append((frequent.get(gram, 0), gram, seen[gram]))
                ordered.sort()
                mask = 0
                for letter in word[1:-1]:
                    mask |= 1 << letter % 61
                for _, gram, place in ordered[: affected + 1]:
                    for length in (len(word) - 2, len(word) - 3):
                        if length >= least_length:
                            rows.append(row)
                            keys.append(xxhash.xxh3_64_intdigest(b"%d %d %b" % (length, place, gram)) - (1 << 63))
                            longer.append(length == len(word) - 3)
                            letters.append(mask)
            kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("word", "n")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(keys, pa.int64()), pa.array(longer, pa.bool_()), pa.array(letters, pa.int64())], ["word", "n", "key", "longer", "letters"])

    return entries


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """(word, n, near, near_n), both ways round, for words that differ by exactly one letter.

    ``words`` has distinct ``word`` of at least ``least_length`` letters and ``n``.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words))
    entries = words.mapInArrow(_list_entries(shared, min(LONGEST_GRAM, least_length), least_length), "word string, n long, key long, longer boolean, letters long")
    x, y = entries.where("not longer").alias("x"), entries.alias("y")
    # Two letter sets that differ in more than two letters cannot be one edit apart.
    alike = F.expr("x.key = y.key and (y.longer or x.word < y.word) and bit_count(x.letters ^ y.letters) <= 2 and levenshtein(x.word, y.word, 1) = 1")
    found = x.join(y, alike).selectExpr("x.word as word", "x.n as n", "y.word as near", "y.n as near_n").distinct()
    return found.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): forms followed to the last one, doubling the steps in every round."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of all texts.

    Words are runs of letters (A-Z lower-cased) with at least ``least_length``
    letters and ``least_count`` occurrences ``n``.  ``n_near`` counts the words
    one letter away.  ``form`` is the most frequent of them (ties: the first in
    code-point order) if it occurs at least ``ratio`` times as often, else NULL.
    ``root`` is where following forms ends, the word itself if it has none.
    NULL and empty texts have no words; an empty table gives no rows; other
    columns are ignored, whatever their names.
    """
    if least_length < SHORTEST_GRAM or ratio < 2:
        raise ValueError(f"words need at least {SHORTEST_GRAM} letters and forms at least twice the count")
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n"))).alias("best")
    near = near_words(words, least_length).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    fits = F.col("best.form_n") >= ratio * F.col("n")
    near = near.select("word", "n_near", F.when(fits, F.col("best.form")).alias("form"), F.when(fits, F.col("best.form_n")).alias("form_n")).checkpoint()
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
