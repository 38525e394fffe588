"""Streaming visitor sessions that revise themselves when late rows arrive.

Each micro-batch is reduced to one row per visitor, 30-minute slot and
publisher with the first and last event time and the row count, and stored
under its id in a slot table bucketed by a hash of the visitor.  A replayed
batch replaces its own rows, so each request counts exactly once.  First and
last times and counts of several batches combine exactly, so the stream keeps
no other state.  Then the sessions of the touched buckets are renumbered from
their complete slot history and replace those buckets in the session table.  A
late row can therefore merge two sessions or split one, and the table always
equals the batch definition over all rows seen.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourtally.operators.analytics import sessions_from_slots, slot_publishers
from hourtally.streaming.upsert import replace_partitions, store_rows

BUCKETS = 64
SLOT_KEYS = ["lex_id", "slot", "pid"]


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("lex_id"), F.lit(BUCKETS)).cast("int"))


def start_session_stream(
    spark: SparkSession,
    enriched_stream: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    slot_dir = f"{state_dir}/slots"
    session_dir = f"{state_dir}/sessions"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        parts = store_rows(batch.sparkSession, _with_bucket(slot_publishers(batch)), batch_id, slot_dir, ["bucket"])
        slots = parts.groupBy(*SLOT_KEYS).agg(
            F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("requests").alias("requests")
        )
        replace_partitions(_with_bucket(sessions_from_slots(slots)), session_dir, ["bucket"])

    writer = enriched_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(refresh)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/sessions").select(
        "lex_id", F.col("session_no").cast("int"), "start_ms", "end_ms", "requests", "pids"
    )
