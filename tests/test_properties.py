"""Laws of the report: hour additivity, order independence, measure bounds."""

import random

from pyspark.sql import functions as F

from hourtally.operators.enrich import enriched_requests
from hourtally.operators.report import hourly_report
from tests.conftest import rows_of


def _log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/request_log.parquet")


def test_single_hour_runs_union_to_full_report(spark, sf_mid):
    log = _log(spark, sf_mid)
    full = hourly_report(enriched_requests(log))
    hours = sorted(tuple(r) for r in log.select("date_utc", "hour_utc").distinct().collect())
    for date, hour in random.Random(5).sample(hours, 4):
        one = log.where((F.col("date_utc") == date) & (F.col("hour_utc") == hour))
        label = f"{date} {hour}:00:00.0"
        assert rows_of(hourly_report(enriched_requests(one))) == rows_of(full.where(F.col("qtime") == label))


def test_report_ignores_row_order_and_partitioning(spark, sf_small):
    log = _log(spark, sf_small)
    base = rows_of(hourly_report(enriched_requests(log)))
    shuffled = log.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(4))
    assert rows_of(hourly_report(enriched_requests(shuffled))) == base


def test_measure_bounds(spark, sf_mid):
    report = hourly_report(enriched_requests(_log(spark, sf_mid))).collect()
    for r in report:
        assert r.total_eligible_requests in (0, r.total_requests)
        if r.total_responses is not None:
            assert r.total_responses <= r.total_eligible_requests <= r.total_requests
