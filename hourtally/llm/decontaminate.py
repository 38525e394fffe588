"""Benchmark passages inside documents, by exact similarity of item-sized windows.

Documents and benchmark items are compared as sequences of words (letters and
digits, any case).  Every run of as many words as an item has is a window; at
the start and end of a document windows are cut to the words that are there.
Window and item are alike when their five-word shingles, weighted by how often
each occurs, overlap by at least the threshold.

Only documents that hold one of an item's anchors are compared with it.
Anchors are its shingles that fewest items share, as many as it takes that a
text without any of them would miss too much.  For such a pair the similarity
of all windows follows from one running sum: a shingle in the document counts
for a range of window starts, which ends where the window has left the shingle
behind and begins where the item's count of it is not yet used up.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.plans.workspace import checkpoint_root

SHINGLE_WORDS = 5
# Most benchmark shingles that every task holds; more are joined by a shuffle.
HELD_SHINGLES = 4_000_000


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; NULL and texts without any have none."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def _shingles(size: str | int) -> str:
    """Place (from 0) and hash of all runs of ``size`` words in the column ``words``."""
    places = f"if(size(words) < {size}, cast(array() as array<int>), sequence(0, size(words) - {size}))"
    return f"transform({places}, i -> struct(i as at, xxhash64(slice(words, i + 1, {size})) as shingle))"


def _anchors(counts: DataFrame, similarity: float) -> DataFrame:
    """(item, shingle) of the anchors of each item."""
    shared = counts.groupBy("shingle").agg(F.count("*").alias("items"))
    before = Window.partitionBy("item").orderBy("items", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.join(shared, "shingle").withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # The small addition keeps rounding from leaving out an anchor.
    return ranked.where(F.col("before") <= F.col("places") * (1 - similarity) + 1e-6).select("item", "shingle")


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) of the best window for each document and item.

    ``first_word`` counts the document's words from 0; of equally similar
    windows the first is given.  ``similarity`` must be above 0.  NULL texts,
    texts and items without words and rows with a NULL id have no result;
    repeated items and documents give the same rows once, and an id with
    several texts gives the best window of them all.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item_col).alias("item_id"), _words(F.col(item_text_col)).alias("words")).where("item_id is not null and size(words) > 0").distinct()
    items = items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words", F.size("words").alias("length"))
    items = items.withColumn("size", F.least("length", F.lit(SHINGLE_WORDS))).withColumn("places", F.expr("length - size + 1")).checkpoint()
    counts = items.select("item", "item_id", "length", "size", "places", F.expr(f"inline({_shingles('size')})"))
    counts = counts.groupBy("item", "item_id", "length", "size", "places", "shingle").agg(F.count("*").cast("int").alias("n")).checkpoint()
    wanted = counts.select("shingle").distinct()
    if counts.count() <= HELD_SHINGLES:
        wanted = F.broadcast(wanted)
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect()) or [SHINGLE_WORDS]

    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("copy"), _words(F.col(text_col)).alias("words")).where("doc_id is not null")
    found = texts.select("doc_id", "copy", F.size("words").alias("n_doc"), F.expr(f"inline(concat({', '.join(map(_shingles, sizes))}))")).join(wanted, "shingle", "left_semi")
    found = found.groupBy("doc_id", "copy", "n_doc", "shingle").agg(F.sort_array(F.collect_set("at")).alias("at")).checkpoint()
    pairs = found.select("doc_id", "copy", "shingle").join(_anchors(counts, similarity), "shingle").select("doc_id", "copy", "item").distinct()
    shared = found.join(pairs, ["doc_id", "copy"]).join(counts, ["item", "shingle"])

    pair = ["doc_id", "copy", "item", "item_id", "n_doc", "length", "size", "places"]
    # Window starts for which a place counts: it lies inside, and fewer than n equal shingles do before it.
    spans = shared.select(*pair, "at", "n", F.posexplode("at").alias("k", "last")).withColumn(
        "first", F.expr("greatest(last - places + 1, if(k >= n, at[if(k >= n, k - n, 0)] + 1, last - places + 1))")
    )
    steps = spans.select(*pair, F.expr("inline(array(struct(first as start, 1 as step), struct(last + 1 as start, -1 as step)))"))
    steps = steps.groupBy(*pair, "start").agg(F.sum("step").alias("step"))
    order = Window.partitionBy("doc_id", "copy", "item").orderBy("start")
    common = steps.select(*pair, "start", F.sum("step").over(order).alias("common"), (F.lead("start").over(order) - 1).alias("end")).where("common > 0")
    # Between two steps only cutting changes the similarity, and it is highest at one of the ends.
    windows = common.select(*pair, "common", F.explode(F.array("start", "end")).alias("start"))
    windows = windows.withColumn("first_word", F.greatest("start", F.lit(0))).withColumn("n_words", F.expr("least(start + length, n_doc) - first_word"))
    alike = windows.withColumn("similarity", F.expr("common / (places + n_words - size + 1 - common)")).where(F.col("similarity") >= similarity)
    best = alike.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("w"))
    return best.select("doc_id", "item_id", (-F.col("w.back")).alias("first_word"), F.col("w.n_words").alias("n_words"), F.col("w.similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = benchmark_passages(docs, benchmark, id_col, text_col, similarity=similarity).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(found, docs[id_col] == F.col("_leak"), "left_anti")
