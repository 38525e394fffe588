"""Runnable queries over a data folder of named Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``request_log``, ``request_lines``, ``report_runs``,
``sort_records``) and returns the result as a DataFrame.  Jobs that write
files put them in a fresh folder under the shared checkpoint folder and
return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.functions.hours import directory_hour_label, path_hour_parts
from hourtally.functions.text import normalize_browser
from hourtally.operators import analytics, components, curation, episodes, models, reach, runs, sort, validation
from hourtally.operators import enrich as enrich_ops
from hourtally.operators import filters, report, visitors
from hourtally.plans import jobs, lookup, revisions, run_journal, sinks, sorted_store
from hourtally.plans.workspace import fresh_folder
from hourtally.sources import csv_lines, partitions, records
from hourtally.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_lines")


def kept_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows that pass the report's filter."""
    return filters.kept_requests(_log(spark, data_dir))


def drop_bounced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows whose reason is present and not exactly 'BOUNCE'."""
    return filters.not_bounced(_log(spark, data_dir))


def require_pid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows with a non-blank pid."""
    return filters.with_publisher(_log(spark, data_dir))


def path_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing folder of the raw lines with its date and hour parts and label."""
    dirs = _lines(spark, data_dir).select("dir").distinct()
    date_part, hour_part = path_hour_parts(F.col("dir"))
    return dirs.select(
        "dir", date_part.alias("date_part"), hour_part.alias("hour_part"), directory_hour_label(F.col("dir")).alias("qtime")
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows the filter drops, with the reason, stored as a quarantine table."""
    out = fresh_folder(spark, "rejected-requests")
    filters.rejected_requests(_log(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with the report's derived columns."""
    return enrich_ops.enriched_requests(_log(spark, data_dir))


def visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First aggregation level: totals per visitor."""
    return report.visitor_totals(enrich_ops.enriched_requests(_log(spark, data_dir)))


def hourly_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report over the typed request table."""
    return report.hourly_report(enrich_ops.enriched_requests(_log(spark, data_dir)))


def browser_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw browser value, its normalised name and its row count."""
    log = _log(spark, data_dir)
    return (
        log.groupBy(F.col("browser").alias("browser_raw"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("browser_raw", normalize_browser(F.col("browser_raw")).alias("browser"), "requests")
    )


def lower_browser(raw):
    """Example caller-supplied browser function: full Unicode lower case."""
    return F.lower(raw)


def custom_browser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report with a caller-supplied browser function (lower case)."""
    return report.hourly_report(enrich_ops.enriched_requests(_log(spark, data_dir), browser_fn=lower_browser))


def ragged_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw request lines parsed by position."""
    return csv_lines.ragged_csv_scan(_lines(spark, data_dir))


def wellformed_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed request lines; rejects are written to a side folder."""
    accepted, rejected = csv_lines.stored_wellformed_scan(_lines(spark, data_dir), fresh_folder(spark, "scanned-lines"))
    rejected.write.parquet(fresh_folder(spark, "rejected-lines"))
    return accepted


def hour_partition_scan(spark: SparkSession, data_dir: str, date: str = "2026-03-15", hour: str = "07") -> DataFrame:
    """One hour of the request table by its folder values."""
    return partitions.hour_partition_scan(_log(spark, data_dir), date, hour)


# ---------------------------------------------------------------------------
# Report jobs over landed lines
# ---------------------------------------------------------------------------


def hourly_report_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines to the hourly report, written as ORC per hour; read back."""
    out = fresh_folder(spark, "hourly-orc")
    jobs.run_hourly_report(spark, _lines(spark, data_dir), out, fmt="orc", failures_dir=out + "-failed-dirs")
    return sinks.read_report(spark, out, "orc")


def hourly_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines to the hourly report, written as headerless CSV per hour.

    CSV cannot tell '' from NULL, so the rows returned are the checkpointed
    report the files were written from, not the files read back.
    """
    out = fresh_folder(spark, "hourly-csv")
    lines = _lines(spark, data_dir)
    hourly = sinks.stable_report(jobs.report_from_lines(lines))
    sinks.write_report(spark, hourly, out, fmt="csv")
    jobs.failed_directories(lines).write.parquet(out + "-failed-dirs")
    return hourly


def hourly_report_fast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over well-formed lines only, malformed lines set aside."""
    out = fresh_folder(spark, "hourly-fast")
    jobs.run_fast_hourly_report(spark, _lines(spark, data_dir), out, rejects_dir=out + "-rejects")
    return sinks.read_report(spark, out, "orc")


def report_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV text line of each hourly report row."""
    return sinks.report_text_lines(hourly_report_table(spark, data_dir))


def report_partition_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report per hour folder, rerun one hour, and read it all back."""
    out = fresh_folder(spark, "report-partitions")
    hourly = sinks.stable_report(hourly_report_table(spark, data_dir))
    sinks.write_report(spark, hourly, out, fmt="orc")
    hours = sinks.report_hours(hourly)
    if hours:
        first = f"{hours[0][0]} {hours[0][1]}:00:00.0"
        sinks.write_report(spark, hourly.where(F.col("qtime") == first), out, fmt="orc", rerun=True, hours=hours[:1])
    return sinks.read_report(spark, out, "orc", with_folders=True)


def _targets_under(root: str):
    """Where an output folder lands under ``root``."""
    return lambda output_dir: root + "/" + output_dir.split("://", 1)[-1].lstrip("/")


def report_run_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out the submitted runs; output folders land under a fresh root."""
    root = fresh_folder(spark, "run-outputs")
    submitted = read_table(spark, data_dir, "report_runs")
    return jobs.launch_report_runs(spark, submitted, _lines(spark, data_dir), _targets_under(root), outcomes_dir=root + "-outcomes")


def report_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out all submitted runs; whether each run's report was written, or why it failed."""
    root = fresh_folder(spark, "run-outputs")
    outcomes = jobs.run_outcomes(read_table(spark, data_dir, "report_runs"))
    run_journal.carry_out_runs(spark, outcomes, _lines(spark, data_dir), _targets_under(root), root + "-journal")
    return run_journal.read_journal(spark, outcomes, root + "-journal").select("run_id", "qtime", "outcome", "reason", "report_rows")


def curated_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines as typed requests, one folder per hour; quarantined lines are written beside them."""
    root = fresh_folder(spark, "curated")
    curation.write_curated(spark, _lines(spark, data_dir), root + "/requests", root + "/quarantine")
    return spark.read.parquet(root + "/requests").drop("dateUTC", "hourUTC")


# ---------------------------------------------------------------------------
# Runs, validation and reconciliation
# ---------------------------------------------------------------------------


def run_hour_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's hour label derived from its input folder."""
    return runs.run_hour_labels(read_table(spark, data_dir, "report_runs"))


def run_output_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose output folder names another hour than their input."""
    return runs.run_output_mismatch(read_table(spark, data_dir, "report_runs"))


def latest_run_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions and the latest run per report hour."""
    return runs.latest_run_per_hour(read_table(spark, data_dir, "report_runs"))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per landed file."""
    return validation.file_validation(_lines(spark, data_dir))


def late_request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per folder hour by lateness in hours."""
    return validation.late_request_profile(_log(spark, data_dir))


def duplicate_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows that landed more than once."""
    return validation.duplicate_request_rows(_log(spark, data_dir))


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour totals of the hourly report."""
    return validation.report_control_totals(hourly_report_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Sort records
# ---------------------------------------------------------------------------


def sort_record_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sort records in a folder and read them back."""
    folder = fresh_folder(spark, "records")
    records.store_records(read_table(spark, data_dir, "sort_records"), folder)
    return records.load_records(spark, folder)


def total_order_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all records by unsigned key bytes; positions from the written files."""
    folder = fresh_folder(spark, "sorted")
    return sort.total_order_sort(spark, read_table(spark, data_dir, "sort_records"), folder)


# ---------------------------------------------------------------------------
# Analytic views
# ---------------------------------------------------------------------------


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_ops.enriched_requests(_log(spark, data_dir))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report at day grain."""
    return analytics.daily_report(_enriched(spark, data_dir))


def report_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report totals per hour, pid and pid-country."""
    return analytics.report_rollups(hourly_report_table(spark, data_dir))


def report_by_event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report labelled by event hour."""
    return analytics.report_by_event_hour(_enriched(spark, data_dir))


def pid_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per pid with zero-filled hours."""
    return analytics.pid_hourly_series(_enriched(spark, data_dir))


def hour_over_hour_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in kept requests against the previous hour per pid."""
    return analytics.hour_over_hour_change(analytics.pid_hourly_series(_enriched(spark, data_dir)))


def pid_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, eligible, responses, visitors, domains and partner ids per pid."""
    return analytics.pid_daily_summary(_enriched(spark, data_dir))


def top_domains_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten root domains with most kept requests per hour."""
    return analytics.top_domains_per_hour(_enriched(spark, data_dir))


def top_visitors_per_pid_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most active visitors per pid and day."""
    return analytics.top_visitors_per_pid_day(_enriched(spark, data_dir))


def response_rate_by_pid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses over eligible requests per pid."""
    return analytics.response_rate_by_pid(_enriched(spark, data_dir))


def cookie_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of kept requests by cookie state per pid."""
    return analytics.cookie_state_share(_enriched(spark, data_dir))


def browser_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, visitors and share per normalised browser."""
    return analytics.browser_mix_daily(_enriched(spark, data_dir))


def partner_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests per pid and partner id count."""
    return analytics.partner_count_histogram(_enriched(spark, data_dir))


def privacy_signal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests by consent string and do-not-track value."""
    return analytics.privacy_signal_breakdown(_enriched(spark, data_dir))


def ip_visitor_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and requests per day and address."""
    return analytics.ip_visitor_fanout(_enriched(spark, data_dir))


def visitor_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per hour by number of kept requests."""
    return analytics.visitor_frequency_histogram(_enriched(spark, data_dir))


def new_visitors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versus returning visitors per hour and pid."""
    return analytics.new_visitors_per_hour(_enriched(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions split by more than 30 minutes of inactivity."""
    return analytics.visitor_sessions(_enriched(spark, data_dir))


def domain_partner_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each domain's visitors with a matched partner id."""
    return analytics.domain_partner_coverage(_enriched(spark, data_dir))


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per hour and pid."""
    return analytics.approx_distinct_visitors(_enriched(spark, data_dir))


def approx_partner_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate partner id count quantiles per pid."""
    return analytics.approx_partner_count_quantiles(_enriched(spark, data_dir))


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter root domains per day."""
    return analytics.approx_top_domains(_enriched(spark, data_dir))


def data_center_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per folder hour, data centre and host over all landed rows."""
    return analytics.data_center_load(_log(spark, data_dir))


def ip_visitor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors linked through shared same-day addresses, as components."""
    return components.ip_visitor_components(_enriched(spark, data_dir))


# ---------------------------------------------------------------------------
# Learned and scored views
# ---------------------------------------------------------------------------


def visitor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments of visitors (k-means)."""
    return models.visitor_clusters(_log(spark, data_dir))


def bot_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler-likeness score per visitor."""
    return models.bot_visitor_scores(_log(spark, data_dir))


def response_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible requests scored with a learned partner-match probability."""
    return models.response_propensity(_enriched(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's hourly kept requests per pid."""
    return models.hourly_volume_forecast(_enriched(spark, data_dir))


def clean_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report without visitors scored as likely crawlers."""
    return models.report_without_crawlers(_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Visitor histories and generated records
# ---------------------------------------------------------------------------


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per visitor."""
    return visitors.visitor_profiles(_enriched(spark, data_dir))


def publisher_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors that two publishers share."""
    return visitors.publisher_audience_overlap(_enriched(spark, data_dir))


def purge_opted_out_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table rewritten, one folder per hour, without the identity of visitors who opted out."""
    log = _log(spark, data_dir)
    out = fresh_folder(spark, "purged-log")
    purged = visitors.purge_opted_out(log).withColumns({"dateUTC": F.col("date_utc"), "hourUTC": F.col("hour_utc")})
    purged.hint("rebalance", "dateUTC", "hourUTC").write.partitionBy("dateUTC", "hourUTC").parquet(out)
    return spark.read.parquet(out).select(*log.columns)


def report_excluding_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report without visitors whose requests mostly bounce."""
    return visitors.report_excluding_crawlers(_log(spark, data_dir))


def generated_sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many generated records as the record table holds."""
    return sort.generate_records(spark, read_table(spark, data_dir, "sort_records").count())


def generate_and_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records generated into one folder, then read back and sorted into another."""
    stored = fresh_folder(spark, "generated-records")
    generated_sort_records(spark, data_dir).write.parquet(stored)
    placed = sort.total_order_sort(spark, spark.read.parquet(stored), fresh_folder(spark, "sorted-records"))
    return placed.select("position", "row_id", "key", "value")


# ---------------------------------------------------------------------------
# Stored summaries and lookups
# ---------------------------------------------------------------------------


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of the hourly report after each landed file that changed it."""
    stored = fresh_folder(spark, "file-totals")
    revisions.take_in_files(_log(spark, data_dir), 1, stored)
    return revisions.report_revisions(revisions.file_contributions(spark, stored))


def audience_reach(spark: SparkSession, data_dir: str, span: int = 24) -> DataFrame:
    """Visitors each publisher reached in the ``span`` hours up to each hour, from stored sketches."""
    stored = fresh_folder(spark, "visitor-sketches")
    reach.hourly_visitor_sketches(_enriched(spark, data_dir)).write.parquet(stored)
    return reach.audience_reach(spark.read.parquet(stored), span)


def late_request_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late requests with the first run that reported their hour after they landed."""
    stored = fresh_folder(spark, "late-requests")
    parsed = csv_lines.parse_lines(_lines(spark, data_dir), ["line_id", "dir"])
    runs.late_requests(parsed).write.parquet(stored)
    able = jobs.run_outcomes(read_table(spark, data_dir, "report_runs")).where("failure is null")
    return runs.first_runs_after_landing(spark.read.parquet(stored), able)


def publisher_request_lookup(
    spark: SparkSession,
    data_dir: str,
    pid: str = "4417",
    first_hour: str = "2026-03-14 18",
    last_hour: str = "2026-03-16 05",
) -> DataFrame:
    """One publisher's requests over a span of hours, from the log stored for such lookups."""
    stored = fresh_folder(spark, "publisher-log")
    lookup.store_for_lookup(_log(spark, data_dir), stored)
    return lookup.look_up_requests(spark, stored, pid, first_hour, last_hour)


def session_match_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors without a partner match get one later in the same session."""
    return episodes.session_match_episodes(_enriched(spark, data_dir))


def sorted_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with odd ids and small keys merged into a sorted store of all others."""
    records = read_table(spark, data_dir, "sort_records")
    is_new = (F.col("row_id") % 2 != 0) & (F.coalesce(F.hex(F.substring("key", 1, 1)), F.lit("")) < "40")
    store = fresh_folder(spark, "sorted-store")
    sorted_store.write_store(spark, records.where(~is_new), store, store + "-first")
    sorted_store.merge_records(spark, records.where(is_new), store, store + "-merge")
    return sorted_store.ranked_records(spark, store)
