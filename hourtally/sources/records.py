"""Binary sort records stored between jobs."""

from pyspark.sql import DataFrame, SparkSession

from hourtally.schema import SORT_RECORD_SCHEMA


def store_records(records: DataFrame, folder: str) -> None:
    """Write (row_id, key, value) records as Parquet; fails if ``folder`` exists."""
    records.select("row_id", "key", "value").write.mode("errorifexists").parquet(folder)


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records written by :func:`store_records`, bytes unchanged."""
    return spark.read.schema(SORT_RECORD_SCHEMA).parquet(folder)
