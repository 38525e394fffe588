"""Checks on landed data: file validation, lateness, duplicates, totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.csvtext import csv_fields, csv_tokens, has_quote, unclosed_quote
from hourtally.functions.hours import HOUR_MILLIS, directory_hour_label, event_millis, label_hours
from hourtally.schema import LOG_COLUMNS, MEASURES

MIN_FIELDS = 16
MAX_FIELDS = 18
BYTE_ORDER_MARK = "\ufeff"


def file_validation(lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by defect, and whether its folder names an hour.

    Each line is parsed where it is read and reduced to its defect flags and
    a SHA-256 digest of its text; only (file, digest, flags) rows are
    shuffled, grouped per distinct text within a file, so repeated lines are
    counted without moving the line text itself.  Both aggregations combine
    map-side.
    """
    tokens = csv_tokens(F.col("line"))
    quoted = has_quote(F.col("line"))
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    first_field = F.regexp_replace(F.try_element_at(csv_fields(tokens, quoted), F.lit(1)), "^" + BYTE_ORDER_MARK, "")
    flags = lines.select(
        "dir",
        "file_name",
        F.unhex(F.sha2(F.col("line"), 256)).alias("digest"),
        F.col("line").endswith("\r").alias("crlf"),
        (body == F.lit("")).alias("blank"),
        (first_field == F.lit("utc_time")).alias("header"),
        F.size(tokens).alias("n_fields"),
        unclosed_quote(tokens, quoted).alias("unclosed"),
    )
    per_text = flags.groupBy("dir", "file_name", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ["crlf", "blank", "header", "n_fields", "unclosed"]],
    )

    def weighted(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))).cast("bigint")

    per_file = per_text.groupBy("dir", "file_name").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        weighted(F.col("crlf")).alias("crlf_lines"),
        weighted(F.col("blank")).alias("blank_lines"),
        weighted(F.col("header")).alias("header_lines"),
        weighted(~F.col("blank") & (F.col("n_fields") < MIN_FIELDS)).alias("short_lines"),
        weighted(F.col("n_fields") > MAX_FIELDS).alias("long_lines"),
        weighted(F.col("unclosed")).alias("unclosed_quote_lines"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_lines"),
    )
    qtime = directory_hour_label(F.col("dir"))
    return per_file.select(
        "dir",
        "file_name",
        qtime.alias("qtime"),
        qtime.isNotNull().alias("valid_hour"),
        "lines",
        "crlf_lines",
        "blank_lines",
        "header_lines",
        "short_lines",
        "long_lines",
        "unclosed_quote_lines",
        "repeated_lines",
    )


def late_request_profile(log: DataFrame) -> DataFrame:
    """Rows per folder hour by whole hours between folder hour and event hour."""
    folder_hours = label_hours(F.concat(F.col("date_utc"), F.lit(" "), F.col("hour_utc")))
    millis = event_millis(F.col("utc_time"))
    lag = (folder_hours - F.floor(millis / F.lit(HOUR_MILLIS))).cast("int")
    return log.groupBy("date_utc", "hour_utc", lag.alias("lag_hours")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_request_rows(log: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies."""
    return (
        log.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def report_control_totals(report: DataFrame) -> DataFrame:
    """Per report hour: report rows and each measure summed over them."""
    return report.groupBy("qtime").agg(
        F.count(F.lit(1)).alias("report_rows"), *[F.sum(m).cast("bigint").alias(m) for m in MEASURES]
    )
