"""One publisher's requests over a span of hours, out of a large stored log.

The log is stored in folders by day and by a hash of the publisher, and sorted
by publisher and hour inside each file.  A lookup opens only the folders of its
days and of one hash value; in these, Parquet's statistics skip the row groups
of other publishers and hours.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hourtally.schema import LOG_COLUMNS

# Folders a day: at a terabyte a day each holds about 4 GB.
PUBLISHER_FOLDERS = 256
_STORED = StructType(
    [StructField(c, StringType()) for c in [*LOG_COLUMNS, "day"]] + [StructField("publisher_folder", IntegerType())]
)


def _publisher_folder(pid: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(pid), F.lit(folders)).cast("int")


def store_for_lookup(log: DataFrame, folder: str, folders: int = PUBLISHER_FOLDERS) -> None:
    """Store every row of ``log`` for lookups; ``folder`` must be new.

    A busy publisher's folder is split over several writers.
    """
    placed = log.select(*LOG_COLUMNS).withColumns(
        {
            "day": F.substring(F.concat_ws(" ", "date_utc", "hour_utc"), 1, 10),
            "publisher_folder": _publisher_folder(F.col("pid"), folders),
        }
    )
    spread = placed.hint("rebalance", "day", "publisher_folder")
    ordered = spread.sortWithinPartitions("day", "publisher_folder", "pid", "date_utc", "hour_utc")
    ordered.write.partitionBy("day", "publisher_folder").parquet(folder)


def look_up_requests(
    spark: SparkSession, folder: str, pid: str, first_hour: str, last_hour: str, folders: int = PUBLISHER_FOLDERS
) -> DataFrame:
    """Rows of exactly this ``pid`` whose folder hour lies between the two hours ('yyyy-MM-dd HH', both included).

    ``folders`` is the number the log was stored with.
    """
    hour = F.concat_ws(" ", "date_utc", "hour_utc")
    return (
        spark.read.schema(_STORED)
        .parquet(folder)
        .where(F.col("day").between(first_hour[:10], last_hour[:10]))
        .where(F.col("publisher_folder") == _publisher_folder(F.lit(pid), folders))
        .where((F.col("pid") == F.lit(pid)) & hour.between(first_hour, last_hour))
        .select(*LOG_COLUMNS)
    )
