"""Total-order sort of fixed-width binary records.

Records are range-partitioned on (key, row_id) and sorted within each
partition, so the written part files concatenate in key order.  Spark
compares binary values as unsigned bytes, shorter prefix first.  Adding
``row_id`` to the range key lets a key repeated in a large share of the
records spread over several partitions instead of landing in one task;
records with equal keys may be in any order, so this changes no result.

Positions are taken from the files as written: each file's record count
gives its offset (a running sum over one small row per file), and a
record's position is its file's offset plus its row index in the file.
Positions therefore describe the files exactly, even if a task was retried.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.schema import SORT_RECORD_SCHEMA


BLOCK_FILES = 10_000


def write_sorted(records: DataFrame, folder: str, partitions: int) -> None:
    """Write records sorted by key into files that concatenate in order of their paths.

    Spark pads the numbers in file names to five digits.  Folders of 10,000 files
    each hold numbers of one length only, so any number of files stays in order.
    """
    ranged = records.select("row_id", "key", "value").repartitionByRange(partitions, F.col("key"), F.col("row_id"))
    block = F.lpad(F.floor(F.spark_partition_id() / F.lit(BLOCK_FILES)).cast("string"), 9, "0")
    (
        ranged.withColumn("block", block)
        .sortWithinPartitions("block", "key", "row_id")
        .write.mode("errorifexists")
        .partitionBy("block")
        .parquet(folder)
    )


def read_sorted_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read sorted files back with each record's global 0-based position."""
    rows = spark.read.schema(SORT_RECORD_SCHEMA).parquet(folder).select(
        "row_id",
        "key",
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )
    per_file = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    # One row per written file: the running sum runs in a single small task.
    offsets = per_file.select(
        "file_path",
        (F.sum("n").over(Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).fillna(0, subset=["offset"])
    return rows.join(F.broadcast(offsets), "file_path").select(
        (F.col("offset") + F.col("row_index")).cast("bigint").alias("position"), "row_id", "key", "value"
    )


# Bytes of one stored record (8-byte id, 10-byte key, 90-byte value) and the
# size each sorted file should reach.
RECORD_BYTES = 108
TARGET_FILE_BYTES = 256 << 20


def sort_partitions(spark: SparkSession, records: DataFrame) -> int:
    """Range partitions for a sort: enough that each holds about 256 MB."""
    n = records.count()
    by_size = -(-n * RECORD_BYTES // TARGET_FILE_BYTES)
    return max(1, by_size, min(spark.sparkContext.defaultParallelism, max(1, n)))


def total_order_sort(spark: SparkSession, records: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Sort records globally into ``folder``; return them with positions."""
    if partitions is None:
        partitions = sort_partitions(spark, records)
    write_sorted(records, folder, partitions)
    return read_sorted_positions(spark, folder)


def generate_records(spark: SparkSession, n: int) -> DataFrame:
    """``n`` fixed-width records generated in parallel from their row ids.

    The key is the first 10 bytes of the MD5 of the decimal row id and the
    value is the row id left-padded with '0' to 90 bytes, so any record can
    be recomputed from its id alone.
    """
    ids = spark.range(n).select(F.col("id").alias("row_id"))
    text = F.col("row_id").cast("string")
    return ids.select(
        "row_id",
        F.unhex(F.substring(F.md5(text), 1, 20)).alias("key"),
        F.lpad(text, 90, "0").cast("binary").alias("value"),
    )
