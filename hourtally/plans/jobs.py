"""End-to-end report jobs over landed request CSV lines.

Input is a DataFrame of raw lines with at least ``dir`` and ``line`` (and
``line_id`` where rejects are recorded), e.g. from
:func:`hourtally.sources.csv_lines.read_landed_lines` or a table of lines.
Each line's report hour comes from its folder path, so one job reports many
hours; lines of folders that name no valid hour are left out and their
folders reported as failed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.functions.hours import directory_hour_label
from hourtally.operators.enrich import enrich
from hourtally.operators.filters import kept_condition
from hourtally.operators.report import hourly_report
from hourtally.plans import fs, sinks
from hourtally.plans.run_journal import carry_out_runs, read_journal
from hourtally.plans.workspace import fresh_folder
from hourtally.schema import REPORT_COLUMNS
from hourtally.sources.csv_lines import parse_lines, stored_wellformed_scan

BrowserFn = Callable[[Column], Column]

# Launcher scripts a submitted run may name, and the report format each writes.
SCRIPT_FORMATS = {
    "jobs/report_hourly_orc.pig": "orc",
    "jobs/report_hourly_csv.pig": "csv",
}


@dataclass
class ReportRun:
    """What a report job produced: the report, the hours it checked (or None), failures."""

    report: DataFrame
    hours: list
    failed_dirs: DataFrame


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Lines of folders that name a valid hour, with that hour as ``qtime``."""
    return lines.withColumn("qtime", directory_hour_label(F.col("dir"))).where(F.col("qtime").isNotNull())


def report_from_parsed(parsed: DataFrame, qtime: Column, browser_fn: BrowserFn | None = None) -> DataFrame:
    """The hourly report over parsed request fields labelled with ``qtime``."""
    labelled = parsed.withColumn("qtime", qtime).where(F.col("qtime").isNotNull())
    return hourly_report(enrich(labelled.where(kept_condition()), F.col("qtime"), browser_fn))


def failed_directories(lines: DataFrame) -> DataFrame:
    """Distinct line folders that name no valid report hour."""
    return lines.select("dir").distinct().where(directory_hour_label(F.col("dir")).isNull())


def landed_hours(lines: DataFrame) -> list[tuple[str, str]]:
    """The (date, hour) folders that lines landed for, whether or not any is kept."""
    return sinks.report_hours(labelled_lines(lines.select("dir").distinct()))


def report_from_lines(lines: DataFrame, browser_fn: BrowserFn | None = None) -> DataFrame:
    """The hourly report over raw lines, every line parsed by position."""
    parsed = parse_lines(labelled_lines(lines.select("dir", "line")), ["dir", "qtime"])
    return report_from_parsed(parsed, F.col("qtime"), browser_fn)


def run_hourly_report(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    fmt: str = "orc",
    rerun: bool = False,
    failures_dir: str | None = None,
) -> ReportRun:
    """Parse, report and write one folder per hour as ORC or CSV.

    When the output root already exists, the report is checkpointed first so
    that checking its hours and writing it compute it once; otherwise it is
    written straight from the plan.  A rerun replaces every hour that lines
    landed for, also one that no kept request is left in.
    """
    report = report_from_lines(lines)
    known = fs.exists(spark, output_root)
    if known:
        report = sinks.stable_report(report)
    covered = landed_hours(lines) if rerun and known else None
    hours = sinks.write_report(spark, report, output_root, fmt=fmt, rerun=rerun, hours=covered)
    failed = failed_directories(lines)
    if failures_dir is not None:
        failed.write.mode("errorifexists").parquet(failures_dir)
    return ReportRun(report, hours, failed)


def run_fast_hourly_report(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    rejects_dir: str,
    rerun: bool = False,
) -> ReportRun:
    """The report over well-formed lines only; rejects written with reasons.

    Lines that are blank, have fewer than 16 fields or leave a quote open go
    to ``rejects_dir`` as (line_id, reason) and count in no report row.
    """
    accepted, rejected = stored_wellformed_scan(lines, fresh_folder(spark, "scanned-lines"))
    rejected.write.mode("errorifexists").parquet(rejects_dir)
    report = report_from_parsed(accepted, directory_hour_label(F.col("dir")))
    known = fs.exists(spark, output_root)
    if known:
        report = sinks.stable_report(report)
    covered = landed_hours(lines) if rerun and known else None
    hours = sinks.write_report(spark, report, output_root, fmt="orc", rerun=rerun, hours=covered)
    return ReportRun(report, hours, failed_directories(lines))


def run_folder_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    fmt: str = "orc",
    qtime: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Report one landing folder into one output folder, as one submitted run does.

    Every row is labelled with ``qtime``, or with the hour the folder path
    names; a path that names no valid hour fails.  The output folder holds
    the report's 14 columns as ORC, or its CSV lines, and an existing folder
    is refused unless ``overwrite`` is asked.
    """
    if fmt not in sinks.FORMATS:
        raise ValueError(f"unknown report format {fmt!r}")
    if qtime is None:
        label = spark.range(1).select(directory_hour_label(F.lit(input_dir.rstrip("/"))).alias("q")).first().q
        if label is None:
            raise ValueError(f"{input_dir} names no valid report hour")
        qtime = label
    lines = spark.read.text(input_dir).select(F.col("value").alias("line"))
    parsed = parse_lines(lines, [])
    report = hourly_report(enrich(parsed.where(kept_condition()), F.lit(qtime)))
    mode = "overwrite" if overwrite else "errorifexists"
    if fmt == "orc":
        report.write.mode(mode).orc(output_dir)
        return spark.read.schema(sinks.REPORT_SCHEMA).orc(output_dir)
    sinks.report_text_lines(report).write.mode(mode).text(output_dir)
    return report


# ---------------------------------------------------------------------------
# Resumable multi-hour runs
# ---------------------------------------------------------------------------

COMPLETE_MARKERS = "_hours_complete"


def _marker_name(date: str, hour: str) -> str:
    return f"dateUTC={date}_hourUTC={hour}"


def completed_hours(spark: SparkSession, output_root: str) -> set[tuple[str, str]]:
    """Hours marked complete under ``output_root``."""
    done = set()
    for name in fs.list_names(spark, f"{output_root.rstrip('/')}/{COMPLETE_MARKERS}"):
        date_part, _, hour_part = name.partition("_hourUTC=")
        done.add((date_part.removeprefix("dateUTC="), hour_part))
    return done


def mark_complete(spark: SparkSession, output_root: str, hours) -> None:
    for date, hour in hours:
        fs.touch(spark, f"{output_root.rstrip('/')}/{COMPLETE_MARKERS}/{_marker_name(date, hour)}")


def resume_hourly_reports(spark: SparkSession, lines: DataFrame, output_root: str, fmt: str = "orc") -> list:
    """Finish a multi-hour report run, or start it.

    Hours marked complete are kept as they are; their lines are left out before
    they are parsed.  Every other
    hour is computed and written with dynamic partition overwrite, which
    replaces any partly written files of that hour.  An hour is marked
    complete only after the write that holds it has committed, so a stop at
    any point leaves at worst unmarked hours that the next run redoes.
    Returns the hours written by this call.
    """
    done = completed_hours(spark, output_root)
    if done:
        labels = [f"{d} {h}:00:00.0" for d, h in sorted(done)]
        lines = lines.where(~F.coalesce(directory_hour_label(F.col("dir")), F.lit("")).isin(labels))
    report = sinks.stable_report(report_from_lines(lines))
    todo = sinks.report_hours(report)
    if todo:
        sinks.write_report(spark, report, output_root, fmt=fmt, rerun=True, hours=todo)
        mark_complete(spark, output_root, todo)
    return todo


# ---------------------------------------------------------------------------
# Submitted runs
# ---------------------------------------------------------------------------


def run_outcomes(runs: DataFrame) -> DataFrame:
    """Each submitted run with its hour, format and why it cannot run (or NULL)."""
    script_format = F.create_map(*[F.lit(x) for kv in SCRIPT_FORMATS.items() for x in kv])
    labelled = runs.select(
        "run_id",
        "script",
        "input_dir",
        "output_dir",
        "submitted_at",
        directory_hour_label(F.col("input_dir")).alias("qtime"),
        F.regexp_replace("input_dir", "/+$", "").alias("read_dir"),
        F.try_element_at(script_format, F.col("script")).alias("fmt"),
    )
    reason = (
        F.when(F.col("qtime").isNull(), F.lit("invalid_hour"))
        .when(F.col("output_dir").isNull(), F.lit("no_output_dir"))
        .when(F.col("fmt").isNull(), F.lit("unknown_script"))
    )
    return labelled.withColumn("failure", reason)


def winning_runs(outcomes: DataFrame) -> DataFrame:
    """Per output folder, the runnable run submitted last (ties: larger run_id)."""
    ok = outcomes.where(F.col("failure").isNull())
    best = F.max_by(F.struct("run_id", "qtime", "read_dir", "fmt"), F.struct("submitted_at", "run_id"))
    return ok.groupBy("output_dir").agg(best.alias("w")).select("output_dir", "w.*")


def launch_report_runs(
    spark: SparkSession,
    runs: DataFrame,
    lines: DataFrame,
    target_of: Callable[[str], str] = lambda d: d,
    outcomes_dir: str | None = None,
) -> DataFrame:
    """Carry out submitted runs and return the rows each output folder holds.

    Each run reads the lines of its input folder, computes the report with every
    row labelled by the run's hour, and replaces its output folder
    (``target_of(output_dir)``) in the format its script names; see
    :func:`hourtally.plans.run_journal.carry_out_runs`.  The rows returned are
    those of the latest run of each output folder.

    A run whose folder cannot be written is recorded in ``outcomes_dir`` as
    failed, with the reason, and the other runs go on.  Without
    ``outcomes_dir`` such an error is raised once all runs are done.
    """
    outcomes = run_outcomes(runs)
    winners = winning_runs(outcomes)
    journal = fresh_folder(spark, "run-journal")
    reports = carry_out_runs(spark, outcomes, lines, target_of, journal)
    # One small file for each run: read once.
    recorded = read_journal(spark, outcomes, journal).checkpoint()
    unwritten = recorded.where("reason = 'write_failed'")
    if outcomes_dir is None:
        first = unwritten.select("run_id", "error").first()
        if first:
            raise OSError(f"the report of run {first.run_id} was not written: {first.error}")
    else:
        replacing = winners.select("output_dir", F.col("run_id").alias("winner"))
        placed = recorded.join(outcomes.select("run_id", "output_dir"), "run_id").join(replacing, "output_dir", "left")
        succeeded = F.col("outcome") == "succeeded"
        placed.select(
            "run_id",
            "output_dir",
            F.col("outcome").alias("status"),
            F.concat_ws(": ", F.when(~succeeded, F.col("reason")), "error").alias("failure"),
            F.when(succeeded & (F.col("winner") != F.col("run_id")), F.col("winner")).alias("replaced_by"),
        ).withColumn("failure", F.nullif("failure", F.lit(""))).write.mode("errorifexists").parquet(outcomes_dir)
    standing = winners.join(unwritten, "run_id", "left_anti").select("output_dir", "run_id", "read_dir")
    return standing.join(reports, "read_dir").select("output_dir", "run_id", *REPORT_COLUMNS)
