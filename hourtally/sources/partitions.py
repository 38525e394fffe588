"""Hour partitions: one hour of the request log by its folder values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hour_partition_scan(log: DataFrame, date: str, hour: str) -> DataFrame:
    """Rows whose folder date and hour equal ``date`` and ``hour`` as text.

    Over a Parquet table the equalities become pushed filters (row groups
    outside the hour are skipped); over a Hive-style folder read they are
    partition filters, so other hours are never listed or opened.
    """
    return log.where((F.col("date_utc") == F.lit(date)) & (F.col("hour_utc") == F.lit(hour)))


def read_hour_folder(spark: SparkSession, root: str, date: str, hour: str, fmt: str = "orc", schema=None) -> DataFrame:
    """Read one ``dateUTC=.../hourUTC=...`` folder of a partitioned output.

    The folder values stay text (a user schema fixes their type) and the
    filter prunes every other hour's folder at planning time.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(root)
    return df.where((F.col("dateUTC") == F.lit(date)) & (F.col("hourUTC") == F.lit(hour)))
