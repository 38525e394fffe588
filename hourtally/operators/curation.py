"""Landed request lines as a clean typed table, with everything else in quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.functions.hours import directory_hour_label, event_millis
from hourtally.functions.text import lenient_int
from hourtally.plans.workspace import fresh_folder
from hourtally.schema import REQUEST_FIELDS
from hourtally.sources.csv_lines import MIN_WELLFORMED_FIELDS, parse_lines

BYTE_ORDER_MARK = "﻿"


def quarantine_reason() -> Column:
    """Why a parsed line is no request, or NULL; the first rule that holds wins."""
    return (
        F.when(F.col("qtime").isNull(), F.lit("invalid_hour"))
        .when(F.col("unclosed"), F.lit("unclosed_quote"))
        .when(F.col("n_fields") < MIN_WELLFORMED_FIELDS, F.lit("short"))
        .when(F.col("utc_time") == "utc_time", F.lit("header"))
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Each line parsed by position, with its folder's hour and ``quarantine_reason``.

    A byte-order mark in front of the line is not part of its first field.
    """
    text = F.when(F.col("line").startswith(BYTE_ORDER_MARK), F.substring("line", 2, 1 << 30)).otherwise(F.col("line"))
    labelled = lines.select("line_id", directory_hour_label(F.col("dir")).alias("qtime"), text.alias("line"))
    parsed = parse_lines(labelled, ["line_id", "qtime"])
    return parsed.select("line_id", "qtime", *REQUEST_FIELDS, quarantine_reason().alias("quarantine_reason"))


def curated_requests(checked: DataFrame) -> DataFrame:
    """One typed row per request; lines that writers sent again count as its ``copies``.

    Lines are the same request when their hour and all fields are equal, NULL
    equal to NULL and apart from ''.  Copies are added up before the shuffle, so
    a line that was sent very often costs one row for each task.
    """
    requests = checked.where("quarantine_reason is null").groupBy("qtime", *REQUEST_FIELDS).agg(F.min("line_id").alias("line_id"), F.count("*").alias("copies"))
    count, cookie = F.col("partner_uids_count"), F.lower("has_cookie")
    typed = {
        "partner_uids_count": F.when(count.isNull(), F.lit(0)).otherwise(lenient_int(count)),
        "has_cookie": F.when(cookie == "true", F.lit(True)).when(cookie == "false", F.lit(False)),
    }
    fields = [typed.get(c, F.col(c)).alias(c) for c in REQUEST_FIELDS if c != "utc_time"]
    return requests.select("line_id", "copies", "qtime", F.timestamp_millis(event_millis(F.col("utc_time"))).alias("event_time"), *fields)


def write_curated(spark: SparkSession, lines: DataFrame, requests_dir: str, quarantine_dir: str) -> None:
    """Write the requests, one folder per hour, and the quarantined lines as (line_id, reason).

    Every line is parsed once: the parsed lines are stored before they part ways.
    """
    staged = fresh_folder(spark, "checked-lines")
    checked_lines(lines).write.parquet(staged)
    checked = spark.read.parquet(staged)
    checked.where("quarantine_reason is not null").select("line_id", F.col("quarantine_reason").alias("reason")).write.parquet(quarantine_dir)
    hours = curated_requests(checked).withColumns({"dateUTC": F.substring("qtime", 1, 10), "hourUTC": F.substring("qtime", 12, 2)})
    hours.hint("rebalance", "dateUTC", "hourUTC").write.partitionBy("dateUTC", "hourUTC").parquet(requests_dir)
