"""Exact duplicates by merging sorted runs of text digests in a tree.

Every input split yields a run: its distinct digests in order, each with the
identifier to keep and the number of rows seen.  Neighbouring runs are then
merged ``FAN_IN`` at a time until one is left.  Each merge sorts by digest and
aggregates the runs as streams, before and after the shuffle, so a text that
fills a third of the table is one entry per run from the first level on.  An
entry also carries the text's length; a digest met with two lengths stops the
job instead of merging different texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.llm.words import UPPER
from hourtally.plans.workspace import checkpoint_root

FAN_IN = 16


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Texts without characters beyond ASCII take the faster function, with the same result.
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _digested(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = normalised(F.col(text_col)).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"))
    return rows.select("*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row"))


def merge_runs(rows: DataFrame, keep: str = "smallest") -> DataFrame:
    """(digest, winner, group_size) of the digest rows, merged level by level.

    ``winner`` is the struct (doc_id, row) of the row that stays.
    """
    best = F.min if keep == "smallest" else F.max
    last_run = rows.agg(F.max("run")).first()[0] or 0
    runs = rows.select("run", "digest", "n_bytes", F.struct("doc_id", "row").alias("winner"), F.lit(1).cast("long").alias("group_size"))
    while True:
        runs = runs.groupBy("run", "digest").agg(
            best("winner").alias("winner"), F.sum("group_size").alias("group_size"), F.min("n_bytes").alias("n_bytes"), F.max("n_bytes").alias("most")
        )
        verified = F.when(F.col("n_bytes") == F.col("most"), F.col("n_bytes")).otherwise(
            F.raise_error(F.lit("two texts of different length have one digest")).cast("int")
        )
        runs = runs.select((F.col("run") / FAN_IN).cast("int").alias("run"), "digest", verified.alias("n_bytes"), "winner", "group_size")
        if last_run == 0:
            return runs.select("digest", "winner", "group_size")
        last_run //= FAN_IN


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; NULL equals the
    empty text.  Of equal texts the row with the smallest (or ``keep="largest"``)
    id stays; among rows that repeat that id, exactly one.  A NULL id stays only
    where no other id exists, or where ``keep`` is "smallest".  Other columns are ignored; an empty table
    gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = _digested(docs, id_col, text_col).checkpoint()
    merged = merge_runs(rows, keep)
    return rows.join(merged, "digest").select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows that stay, with all their columns; rows that repeat an id and its text become one."""
    found = exact_duplicates(docs, id_col, text_col, keep).checkpoint()
    # An id whose rows all go, and an id that keeps fewer rows than it has.
    ids = found.groupBy("doc_id").agg(F.sum(F.col("kept").cast("int")).alias("stay"), F.count("*").alias("n")).where("stay < n")
    gone = ids.where("stay = 0").select(F.col("doc_id").alias("_gone"))
    thinned = ids.where("stay > 0").select(F.col("doc_id").alias("_thinned"))
    rest = docs.join(gone, docs[id_col].eqNullSafe(F.col("_gone")), "left_anti")
    whole = rest.join(thinned, rest[id_col].eqNullSafe(F.col("_thinned")), "left_anti")
    stays = found.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    repeated = rest.join(thinned, rest[id_col].eqNullSafe(F.col("_thinned")), "left_semi")
    repeated = repeated.withColumn("_digest", F.sha2(normalised(F.col(text_col)).cast("binary"), 256))
    repeated = repeated.join(stays, repeated[id_col].eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha")), "left_semi")
    return whole.unionByName(repeated.dropDuplicates([id_col, "_digest"]).drop("_digest"))
