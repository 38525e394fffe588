"""Positional parsing of request CSV lines.

Input is a DataFrame of raw lines, as landed files give them: at least a
``line`` column plus identifying columns such as ``line_id`` and ``dir``.
Parsing is pure Spark SQL (see :mod:`hourtally.functions.csvtext`); the parsed
record is produced through ``inline(array(struct(...)))`` so that filters on
parsed fields are not pushed below the parse, which would re-run the
tokeniser once per predicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.functions.csvtext import csv_fields, csv_tokens, has_quote, unclosed_quote
from hourtally.schema import REQUEST_FIELDS

# Lines with fewer fields than this are not well formed.
MIN_WELLFORMED_FIELDS = 16


def parse_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each line into the 18 request fields plus parse diagnostics.

    Output: ``keep`` columns, the 18 request fields (empty field ``''``,
    field beyond the line's end NULL, extra fields ignored), ``n_fields`` and
    ``unclosed`` (some quoted field never closes).
    """
    tokens = lines.select(
        *keep, csv_tokens(F.col("line")).alias("_tokens"), has_quote(F.col("line")).alias("_quoted")
    )
    quoted = F.col("_quoted")
    values = tokens.select(
        *keep,
        csv_fields(F.col("_tokens"), quoted).alias("_values"),
        F.size("_tokens").alias("n_fields"),
        unclosed_quote(F.col("_tokens"), quoted).alias("unclosed"),
    )
    record = F.struct(
        *[F.col(k) for k in keep],
        *[F.try_element_at("_values", F.lit(i + 1)).alias(name) for i, name in enumerate(REQUEST_FIELDS)],
        F.col("n_fields"),
        F.col("unclosed"),
    )
    return values.select(F.inline(F.array(record)))


def ragged_csv_scan(lines: DataFrame) -> DataFrame:
    """Every line parsed by position: line_id, dir, 18 fields, n_fields."""
    parsed = parse_lines(lines, ["line_id", "dir"])
    return parsed.select("line_id", "dir", *REQUEST_FIELDS, F.col("n_fields").cast("int"))


def wellformed_csv_scan(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split lines into well-formed records and rejects.

    A line is well formed when it has at least 16 fields and every quoted
    field is closed.  Returns ``(accepted, rejected)``: accepted carries the
    ``keep`` columns and the 18 fields exactly as :func:`ragged_csv_scan`
    gives them; rejected carries ``line_id`` and ``reason``
    (``unclosed_quote`` before ``short``).
    """
    keep = keep or ["line_id", "dir"]
    return _parted(_judged(lines, keep), keep)


def stored_wellformed_scan(lines: DataFrame, folder: str, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """As :func:`wellformed_csv_scan`, for callers that use both results.

    The parsed lines are first written to ``folder`` (new), rejects apart from
    records, so each line is parsed once and each result reads only its own files.
    """
    keep = keep or ["line_id", "dir"]
    judged = _judged(lines, keep)
    judged.write.partitionBy("reason").parquet(folder)
    return _parted(lines.sparkSession.read.schema(judged.schema).parquet(folder), keep)


def _judged(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Parsed lines with the ``reason`` why they are not well formed, or NULL."""
    parsed = parse_lines(lines, keep if "line_id" in keep else ["line_id", *keep])
    reason = F.when(F.col("unclosed"), F.lit("unclosed_quote")).when(F.col("n_fields") < MIN_WELLFORMED_FIELDS, F.lit("short"))
    return parsed.withColumn("reason", reason)


def _parted(judged: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    accepted = judged.where("reason is null").select(*keep, *REQUEST_FIELDS)
    return accepted, judged.where("reason is not null").select("line_id", "reason")


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of every landed file under ``root`` (recursively).

    Output: ``line_id`` (unique, not dense), ``dir``, ``file_name`` and
    ``line``.  ``dir`` is the file's folder, from which the report hour is
    derived, so one job can label many hour folders at once.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(root)
    path = F.col("_metadata.file_path")
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("dir"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )
