"""Exactly-once ingest of landed request lines into a typed request table.

Two streaming queries read the same landing folder: one appends parsed lines
of folders that name a valid hour to the request table, the other appends
lines of all other folders to a quarantine table.  Both use Spark's file
sink, whose commit log lists exactly the files each micro-batch wrote, and
both keep their source offsets in their own checkpoint, so a restart at any
point neither loses nor repeats a landed file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hourtally.functions.hours import directory_hour_label
from hourtally.schema import REQUEST_FIELDS
from hourtally.sources.csv_lines import parse_lines

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("dir", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)
KEEP = ["line_id", "dir", "file_name", "line_no"]


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with qtime from their folder (NULL for no valid hour)."""
    parsed = parse_lines(lines, KEEP)
    return parsed.select(*KEEP, directory_hour_label(F.col("dir")).alias("qtime"), *REQUEST_FIELDS)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 16,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the table and quarantine streams over ``landing_dir``."""
    source = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    labelled = labelled_lines(source)

    def start(df, path, name):
        writer = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", f"{checkpoint_dir}/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    return [
        start(labelled.where(F.col("qtime").isNotNull()), table_dir, "table"),
        start(labelled.where(F.col("qtime").isNull()).drop("qtime"), quarantine_dir, "quarantine"),
    ]


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The request table as committed by the stream (file sink log only)."""
    return spark.read.parquet(table_dir)
