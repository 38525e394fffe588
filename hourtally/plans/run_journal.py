"""Submitted report runs carried out with a durable journal of their outcomes.

All reports are computed in one pass over the lines and written once, into a
staging folder with one subfolder per report: runs that read the same folder and
write the same output in the same format share it.  Then each run's report is
moved to its target, the one that it replaces goes back to staging, and only after
that the run's outcome enters the journal.  Disk and writing therefore grow with
the different reports, not with the runs.  A stop at any point loses no recorded
outcome, and the next call carries out the runs that have none.
"""

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourtally.functions.csvtext import csv_line
from hourtally.operators.enrich import enrich
from hourtally.operators.filters import kept_condition
from hourtally.operators.report import hourly_report
from hourtally.plans import fs
from hourtally.plans.workspace import fresh_folder
from hourtally.schema import REPORT_COLUMNS, REPORT_SCHEMA
from hourtally.sources.csv_lines import parse_lines

# Runs published at once, and runs known to the Spark driver at a time.
PUBLISH_THREADS, PUBLISH_BATCH = 8, 1000
_TEXT_SCHEMA = StructType([StructField("value", StringType())])


def _journal_schema(runs: DataFrame) -> StructType:
    texts = [StructField(c, StringType()) for c in ("qtime", "outcome", "reason", "error")]
    return StructType([StructField("run_id", runs.schema["run_id"].dataType), *texts, StructField("report_rows", LongType())])


def read_journal(spark: SparkSession, runs: DataFrame, journal: str) -> DataFrame:
    """(run_id, qtime, outcome, reason, error, report_rows) per recorded run; an entry cut off by a stop does not count."""
    schema = _journal_schema(runs)
    if not fs.exists(spark, journal):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(journal).where("run_id is not null and outcome is not null").dropDuplicates(["run_id"])


def folder_reports(lines: DataFrame, folders: DataFrame) -> DataFrame:
    """The hourly report of each folder in ``folders`` (read_dir, qtime), with ``read_dir`` in front."""
    wanted = folders.select("read_dir", F.col("qtime").alias("run_qtime")).distinct()
    selected = lines.select("dir", "line").join(wanted, F.col("dir") == F.col("read_dir"))
    parsed = parse_lines(selected, ["read_dir", "run_qtime"])
    enriched = enrich(parsed.where(kept_condition()), F.col("run_qtime"), carry=("read_dir",))
    return hourly_report(enriched, extra_keys=("read_dir",))


def _staged_report(staged: str, run: Row) -> str:
    return f"{staged}/{run['fmt']}/report={run['report']}"


def _publish(spark: SparkSession, staged: str, target: str, run: Row) -> None:
    """Make the staged report the content of ``target``, replacing what an earlier call wrote there."""
    source = _staged_report(staged, run)
    schema = REPORT_SCHEMA if run["fmt"] == "orc" else _TEXT_SCHEMA
    kind = "orc" if run["fmt"] == "orc" else "text"
    if not run["report_rows"] and not fs.exists(spark, source):
        spark.createDataFrame([], schema).write.format(kind).save(source)
    if not fs.move_to_new(spark, source, target):
        spark.read.schema(schema).format(kind).load(source).write.mode("overwrite").format(kind).save(target)


def _batches(runs: Iterator[Row]) -> Iterator[list[Row]]:
    while batch := list(islice(runs, PUBLISH_BATCH)):
        yield batch


def carry_out_runs(spark: SparkSession, outcomes: DataFrame, lines: DataFrame, target_of: Callable[[str], str], journal: str) -> DataFrame:
    """Carry out every run without a recorded outcome; returns their reports by ``read_dir``.

    ``outcomes`` is what :func:`hourtally.plans.jobs.run_outcomes` derives from the
    submitted runs.  Runs that cannot run are recorded first.  Runs that share an
    output folder are published in the order of their submission (ties by run id),
    so the latest stays.  A run whose write fails is recorded with ``write_failed``
    and the error, and the others go on.
    """
    remaining = outcomes.join(read_journal(spark, outcomes, journal), "run_id", "left_anti")
    failed = remaining.where("failure is not null").select("run_id", "qtime", F.lit("failed").alias("outcome"), F.col("failure").alias("reason"))
    failed.write.mode("append").json(journal)

    staged = fresh_folder(spark, "staged-runs")
    able = remaining.where("failure is null").withColumn("folder", F.sha2(F.col("run_id").cast("string"), 256))
    able = able.withColumn("report", F.sha2(F.to_json(F.array("output_dir", "read_dir")), 256))
    folder_reports(lines, able).write.parquet(f"{staged}/reports")
    reports = spark.read.parquet(f"{staged}/reports")
    rows = able.select("report", "fmt", "read_dir").distinct().join(reports, "read_dir").hint("rebalance", "report")
    rows.where("fmt = 'orc'").select("report", *REPORT_COLUMNS).write.partitionBy("report").orc(f"{staged}/orc")
    rows.where("fmt = 'csv'").select("report", csv_line(*[F.col(c) for c in REPORT_COLUMNS]).alias("value")).write.partitionBy("report").text(f"{staged}/csv")

    counts = reports.groupBy("read_dir").agg(F.count("*").alias("report_rows"))
    able = able.join(counts, "read_dir", "left").na.fill(0, ["report_rows"])
    ordered = able.select("run_id", "qtime", "output_dir", "folder", "report", "fmt", "report_rows").orderBy("submitted_at", "run_id")

    # The targets filled so far: the report that stands there, and where it goes when another one replaces it.
    placed: dict[str, tuple[str, str]] = {}

    def place(target: str, run: Row) -> None:
        source = _staged_report(staged, run)
        standing, home = placed.get(target, (None, None))
        if standing == source:
            return
        if standing:
            del placed[target]
            fs.move_to_new(spark, target, home)
        _publish(spark, staged, target, run)
        # Where an earlier call's report was overwritten, the staged one is still in its place.
        placed[target] = source, f"{source}-{run['folder']}" if fs.exists(spark, source) else source

    def publish(of_one_target: list[Row]) -> None:
        for run in of_one_target:
            entry = {"run_id": run["run_id"], "qtime": run["qtime"], "outcome": "succeeded", "report_rows": run["report_rows"]}
            try:
                place(target_of(run["output_dir"]), run)
            except (PySparkException, Py4JJavaError) as error:
                entry |= {"outcome": "failed", "reason": "write_failed", "error": str(error).strip().splitlines()[0], "report_rows": None}
            fs.write_text(spark, f"{journal.rstrip('/')}/run-{run['folder']}.json", json.dumps(entry) + "\n")

    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        for batch in _batches(ordered.toLocalIterator()):
            by_target = groupby(sorted(batch, key=lambda r: r["output_dir"]), key=lambda r: r["output_dir"])
            list(pool.map(publish, [list(group) for _, group in by_target]))
    return reports
