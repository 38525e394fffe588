"""Shuffled training shards by a two-pass external shuffle.

The first pass deals every record to a shard and to one of the shard's buckets
by seeded hashes; there are as many buckets as it takes for one to fit in a
task's memory.  The second pass brings each bucket together, puts its records
in random order (Fisher-Yates) and writes them to the shard's folder.  Shards
read in bucket order are then a uniform shuffle of all records.

A record's shard is the one with the highest hash of (seed, id, shard).  Adding
a shard therefore moves records only into the new one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.plans.workspace import fresh_folder

# Text of one bucket; a task holds a bucket and its shuffled copy.
BUCKET_BYTES = 32 << 20
# Bytes counted for a record beside its text.
RECORD_BYTES = 8


def shard_of(record_id: Column, shards: int, seed: int) -> Column:
    """The shard from 0 to ``shards - 1`` with the highest hash for this id."""
    scores = [F.struct(F.xxhash64(F.lit(seed), record_id, F.lit(k)).alias("score"), F.lit(k).alias("shard")) for k in range(shards)]
    return F.array_max(F.array(*scores))["shard"]


def _shuffled(seed: int):
    def shuffle(table: pa.Table) -> pa.Table:
        shard, bucket = table["shard"][0].as_py(), table["bucket"][0].as_py()
        # A fixed starting order makes a repeated task give the same result.
        table = table.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
        order = np.random.default_rng([seed, shard, bucket]).permutation(len(table))
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(table)))).drop_columns(["tie"])

    return shuffle


def write_shards(docs: DataFrame, folder: str, shards: int = 24, seed: int = 17, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shuffled shards below ``folder`` (new) and return them as stored.

    Columns: ``doc_id``, ``text``, ``bucket``, ``place`` and ``shard``; a shard's
    order is by bucket and place.  Every row is stored once, repeated rows as
    often as they occur; NULL ids share one shard, NULL texts stay NULL.  Other
    columns are not stored.  An empty table gives an empty folder's schema.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES)).first()[0] or 0
    buckets = size // (shards * BUCKET_BYTES) + 1
    dealt = rows.select(
        "doc_id", "text", shard_of(F.col("doc_id"), shards, seed).alias("shard"), F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(buckets)).alias("bucket"),
        F.xxhash64("text").alias("tie"),
    )
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, shard int, bucket long, place long"
    shuffled = dealt.groupBy("shard", "bucket").applyInArrow(_shuffled(seed), schema)
    shuffled.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema("doc_id " + schema.split(" ", 1)[1].replace("shard int, ", "") + ", shard int").parquet(folder)


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 17, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write shards to shared storage and list their records.

    One row per record: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``,
    ``slot`` (place in the shard, from 0) and ``grown_shard`` (the shard it
    would have with one shard more).
    """
    stored = write_shards(docs, fresh_folder(docs.sparkSession, "shards"), shards, seed, id_col, text_col)
    counts = stored.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    listed = stored.select(
        "doc_id", (F.octet_length(data) + RECORD_BYTES).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), "shard", "bucket", "place",
        shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"),
    )
    return listed.join(bases, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("base") + F.col("place")).alias("slot"), "grown_shard"
    )
