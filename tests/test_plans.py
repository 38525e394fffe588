"""Physical plans: pushdown, pruning, two exchanges, no Python evaluation."""

import re

from hourtally.operators.enrich import enriched_requests
from hourtally.operators.report import hourly_report
from hourtally.plans import catalog, jobs
from hourtally.sources.partitions import hour_partition_scan


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_report_plan(spark, sf_mid):
    log = spark.read.parquet(f"{sf_mid}/request_log.parquet")
    text = formatted(hourly_report(enriched_requests(log)))
    assert "Not(EqualTo(req_filter_reasons,BOUNCE))" in text
    assert "IsNotNull(req_filter_reasons)" in text
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "ip_address" not in schema and "region" not in schema and "host_name" not in schema
    assert text.count("Exchange hashpartitioning") == 2 or len(re.findall(r"\(\d+\) Exchange", text)) == 2
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_registered_report_scans_once_and_shuffles_only_aggregates(spark, sf_mid):
    text = formatted(catalog.hourly_report_table(spark, sf_mid))
    assert len(re.findall(r"\(\d+\) Scan parquet", text)) == 1
    assert len(re.findall(r"\(\d+\) Exchange", text)) == 2


def test_line_report_parses_once(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/request_lines.parquet")
    text = formatted(jobs.report_from_lines(lines))
    assert text.count("regexp_extract_all") >= 1
    assert "Join" not in text
    assert len(re.findall(r"\(\d+\) Generate", text)) == 1
    assert len(re.findall(r"\(\d+\) Exchange", text)) == 2
    assert "PythonUDF" not in text


def test_hour_scan_pushes_filters(spark, sf_mid):
    log = spark.read.parquet(f"{sf_mid}/request_log.parquet")
    text = formatted(hour_partition_scan(log, "2026-03-15", "07"))
    assert "EqualTo(date_utc,2026-03-15)" in text and "EqualTo(hour_utc,07)" in text


def test_top_k_limits_before_shuffle(spark, sf_mid):
    from hourtally.operators.analytics import top_visitors_per_pid_day

    df = top_visitors_per_pid_day(enriched_requests(spark.read.parquet(f"{sf_mid}/request_log.parquet")))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
