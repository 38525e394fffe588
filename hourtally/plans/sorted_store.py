"""A store of records sorted by key that takes in new records without being rewritten.

The store is a folder of ranges, ``from=<bound>``, each with the records from
its bound up to the next one in a single sorted file.  Bounds are written so
that their order as text is the order of (key, row_id): in name order the files
hold all records in ascending key order, however many there are.  A merge reads
and replaces only the ranges that new records fall into.
"""

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.operators.sort import RECORD_BYTES, TARGET_FILE_BYTES, read_sorted_positions, sort_partitions
from hourtally.plans import fs

# Sorts before every other bound, so the first range also takes smaller keys.
LOWEST = "-"
_STORED = "row_id bigint, key binary, value binary, `from` string"


def _bound() -> Column:
    """(key, row_id) as text in the same order; '-' sorts before every digit, so a prefix comes first."""
    unsigned = F.hex(F.col("row_id").bitwiseXOR(F.lit(-(1 << 63))))
    return F.concat(F.hex("key"), F.lit("-"), F.lpad(unsigned, 16, "0"))


def _stage(records: DataFrame, pieces: int, staging: str) -> None:
    """Write records with the range they fall into (``within``) as sorted files."""
    spread = records.select("row_id", "key", "value", "within").repartitionByRange(pieces, "key", "row_id")
    spread.sortWithinPartitions("key", "row_id").write.mode("overwrite").parquet(staging)


def _place(spark: SparkSession, staging: str, folder: str) -> None:
    """Make each staged file's part of a range a range of its own; the first part keeps the range's bound.

    Repeating this leaves the same ranges.
    """
    staged = spark.read.parquet(staging).select("*", F.col("_metadata.file_name").alias("file"))
    parts = staged.groupBy("within", "file").agg(F.min(_bound()).alias("bound"))
    first = F.row_number().over(Window.partitionBy("within").orderBy("bound")) == 1
    named = parts.select("within", "file", F.when(first, F.col("within")).otherwise(F.col("bound")).alias("from"))
    placed = staged.join(named, ["within", "file"]).select("row_id", "key", "value", "from")
    ordered = placed.repartition("from").sortWithinPartitions("from", "key", "row_id")
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("from").parquet(folder)


def write_store(spark: SparkSession, records: DataFrame, folder: str, staging: str) -> None:
    """Write ``records`` as a new sorted store."""
    if fs.exists(spark, folder):
        raise FileExistsError(folder)
    _stage(records.withColumn("within", F.lit(LOWEST)), sort_partitions(spark, records), staging)
    _place(spark, staging, folder)


def merge_records(spark: SparkSession, new: DataFrame, folder: str, staging: str) -> None:
    """Merge ``new`` records into the store; ranges that none of them falls into keep their files.

    The ranges to replace are first completed in ``staging``, one folder for each
    merge.  After a stop, the same call with the same ``staging`` goes on from
    there, so no record is lost or merged twice.  Ranges that outgrow a file's
    target size are split.
    """
    if not fs.exists(spark, f"{staging}/_SUCCESS"):
        # One short text per 256 MB of the store: about 20 MB for 100 TB.
        bounds = sorted(n.removeprefix("from=") for n in fs.list_names(spark, folder) if n.startswith("from=")) or [LOWEST]
        known = spark.sparkContext.broadcast(bounds)

        @F.pandas_udf("string")
        def range_of(bound: pd.Series) -> pd.Series:
            return bound.map(lambda b: known.value[max(0, bisect_right(known.value, b) - 1)])

        arriving = new.select("row_id", "key", "value", range_of(_bound()).alias("within"))
        touched = [r.within for r in arriving.select("within").distinct().collect()]
        if not touched:
            return
        stored = spark.read.schema(_STORED).parquet(folder).where(F.col("from").isin(touched))
        merged = stored.withColumnRenamed("from", "within").unionByName(arriving)
        _stage(merged, -(-merged.count() * RECORD_BYTES // TARGET_FILE_BYTES), staging)
    _place(spark, staging, folder)


def ranked_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the store with its ``rank``, the number of records with a smaller key."""
    placed = read_sorted_positions(spark, folder)
    ranks = placed.groupBy("key").agg(F.min("position").alias("rank"))
    return placed.join(ranks, "key").select("rank", "row_id", "key", "value")
