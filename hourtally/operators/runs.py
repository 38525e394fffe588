"""Submitted report runs: their hour labels, reruns and mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.hours import (
    directory_hour_label,
    event_hour_label,
    event_millis,
    hour_label,
    label_hours,
    path_hour_parts,
)
from hourtally.operators.filters import kept_condition


def run_hour_labels(runs: DataFrame) -> DataFrame:
    """Each run's date and hour parts of its input path and the hour label."""
    date_part, hour_part = path_hour_parts(F.col("input_dir"))
    labelled = runs.select(
        "run_id", "input_dir", date_part.alias("date_part"), hour_part.alias("hour_part")
    ).withColumn("qtime", hour_label(F.col("date_part"), F.col("hour_part")))
    return labelled.withColumn("valid", F.col("qtime").isNotNull())


def run_output_mismatch(runs: DataFrame) -> DataFrame:
    """Runs whose output folder names another hour than their input folder."""
    labelled = runs.select(
        "run_id",
        directory_hour_label(F.col("input_dir")).alias("input_qtime"),
        directory_hour_label(F.col("output_dir")).alias("output_qtime"),
    )
    differing = labelled.where(
        F.col("input_qtime").isNotNull()
        & F.col("output_qtime").isNotNull()
        & (F.col("input_qtime") != F.col("output_qtime"))
    )
    return differing.withColumn(
        "hours_apart", (label_hours(F.col("output_qtime")) - label_hours(F.col("input_qtime"))).cast("int")
    )


def latest_run_per_hour(runs: DataFrame) -> DataFrame:
    """Per valid report hour: submissions, reruns, first/last time, latest run."""
    labelled = runs.withColumn("qtime", directory_hour_label(F.col("input_dir"))).where(F.col("qtime").isNotNull())
    return labelled.groupBy("qtime").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.count(F.lit(1)) - 1).alias("reruns"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
        F.max_by("run_id", F.struct("submitted_at", "run_id")).alias("latest_run_id"),
    )


def late_requests(parsed: DataFrame) -> DataFrame:
    """Kept requests (line_id, dir and the parsed fields) that landed in a later hour than they happened in."""
    timed = parsed.where(kept_condition()).select(
        "line_id",
        event_hour_label(event_millis(F.col("utc_time"))).alias("event_qtime"),
        directory_hour_label(F.col("dir")).alias("landed_qtime"),
    )
    return timed.where(F.col("event_qtime") < F.col("landed_qtime"))


def first_runs_after_landing(late: DataFrame, runs: DataFrame) -> DataFrame:
    """Each late request with the first run of its own hour submitted after it landed, or NULLs.

    ``runs`` are runs that can succeed (run_id, qtime, submitted_at).  A request
    has landed when its landed hour ends, so only whole hours matter: requests
    are reduced to their pairs of hours and runs to the first of each label and
    hour of submission.  One ordered pass over these few rows finds every next run.
    """
    landed = late.withColumn("hour", label_hours(F.col("landed_qtime")) + 1)
    submitted = F.floor(F.unix_seconds("submitted_at") / F.lit(3600)).cast("bigint")
    first_runs = runs.groupBy(F.col("qtime").alias("event_qtime"), submitted.alias("hour")).agg(
        F.min(F.struct("submitted_at", "run_id")).alias("run")
    )
    asked = landed.select("event_qtime", "hour").distinct().withColumn("asked", F.lit(True))
    from_now_on = Window.partitionBy("event_qtime").orderBy("hour").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    both = asked.unionByName(first_runs, allowMissingColumns=True)
    answered = both.withColumn("next_run", F.min("run").over(from_now_on)).where("asked")
    return landed.join(answered.select("event_qtime", "hour", "next_run"), ["event_qtime", "hour"]).select(
        "line_id", "event_qtime", "landed_qtime", "next_run.run_id", "next_run.submitted_at"
    )
