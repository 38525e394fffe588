"""Queries answered from stored summaries, against brute force and with made-up late files."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hourtally.operators import episodes, reach, runs
from hourtally.operators.enrich import enriched_requests
from hourtally.operators.report import hourly_report
from hourtally.plans import catalog, jobs, lookup
from hourtally.plans.workspace import fresh_folder
from hourtally.sources.csv_lines import ragged_csv_scan
from hourtally.sources.tables import read_table
from tests.conftest import rows_of
from tests.test_visitors import made_up_log


def exact_reach(enriched, span):
    """Distinct visitors of every publisher and hour span, from sets."""
    seen, hours = defaultdict(set), set()
    for r in enriched.select("pid", "qtime", "lex_id").distinct().collect():
        try:
            hour = datetime.strptime(r.qtime, "%Y-%m-%d %H:00:00.0")
        except ValueError:
            continue
        hours.add(hour)
        if r.lex_id:
            for later in range(span):
                seen[r.pid, hour + timedelta(hours=later)].add(r.lex_id)
    return {(p, f"{h:%Y-%m-%d %H}:00:00.0"): len(v) for (p, h), v in seen.items() if h <= max(hours)}


@pytest.mark.parametrize("data, span", [("odd_dir", 24), ("sf_mid", 24), ("sf_small", 1), ("sf_small", 7)])
def test_reach_is_close_to_exact_counts(spark, request, data, span):
    data_dir = request.getfixturevalue(data)
    want = exact_reach(enriched_requests(read_table(spark, data_dir, "request_log")), span)
    got = {(r.pid, r.qtime): r.visitors_estimate for r in catalog.audience_reach(spark, data_dir, span).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in want.items())


def test_reach_of_many_visitors_ignores_row_order_and_repeats(spark):
    hour = F.concat(F.lit("2026-03-14 0"), (F.col("id") % 3).cast("string"), F.lit(":00:00.0"))
    seen = spark.range(60_000).select(F.lit("1").alias("pid"), hour.alias("qtime"), F.col("id").cast("string").alias("lex_id"))
    shuffled = seen.union(seen).repartition(7, F.xxhash64("lex_id")).sortWithinPartitions(F.xxhash64("lex_id"))
    results = [sorted(reach.audience_reach(reach.hourly_visitor_sketches(s), 2).collect()) for s in (seen, shuffled)]
    assert results[0] == results[1]
    assert [round(r.visitors_estimate / v) for r, v in zip(results[0], (20_000, 40_000, 40_000))] == [1, 1, 1]
    assert all(abs(r.visitors_estimate / v - 1) < 0.05 for r, v in zip(results[0], (20_000, 40_000, 40_000)))


@pytest.mark.parametrize("data", ["odd_dir", "sf_small", "sf_mid"])
def test_late_requests_find_the_run_of_a_nested_loop(spark, request, data):
    data_dir = request.getfixturevalue(data)
    able = jobs.run_outcomes(read_table(spark, data_dir, "report_runs")).where("failure is null")
    by_hour = defaultdict(list)
    for r in able.select("qtime", F.unix_micros("submitted_at").alias("at"), "run_id").collect():
        by_hour[r.qtime].append((r["at"], r.run_id))
    want = {}
    late = runs.late_requests(ragged_csv_scan(read_table(spark, data_dir, "request_lines")))
    for r in late.collect():
        landed = datetime.strptime(r.landed_qtime, "%Y-%m-%d %H:00:00.0").replace(tzinfo=timezone.utc)
        moment = (int(landed.timestamp()) + 3600) * 1_000_000
        want[r.line_id] = min((run for run in by_hour[r.event_qtime] if run[0] >= moment), default=(None, None))
    found = catalog.late_request_runs(spark, data_dir).withColumn("at", F.unix_micros("submitted_at")).collect()
    assert {r.line_id: (r["at"], r.run_id) for r in found} == want and len(found) == len(want)


def test_runs_at_the_end_of_the_landed_hour_count_and_ties_go_to_the_smaller_id(spark):
    late = [(1, "2026-03-14 05:00:00.0", "2026-03-14 07:00:00.0"), (2, "2026-03-14 05:00:00.0", "2026-03-14 08:00:00.0")]
    submitted = [(9, "07:59:59.999999"), (8, "08:00:00"), (7, "08:00:00"), (6, "08:30:00")]
    table = spark.createDataFrame([(i, "2026-03-14 05:00:00.0", f"2026-03-14T{t}Z") for i, t in submitted], "run_id long, qtime string, at string")
    found = runs.first_runs_after_landing(
        spark.createDataFrame(late, "line_id long, event_qtime string, landed_qtime string"),
        table.withColumn("submitted_at", F.col("at").cast("timestamp")),
    )
    assert {r.line_id: r.run_id for r in found.collect()} == {1: 7, 2: None}


def files_read(df) -> int:
    """Files that the scan of a plan without shuffles opened."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return plan.collectLeaves().head().metrics().get("numFiles").get().value()


def test_lookup_skips_files_and_adjoining_spans_add_up(spark, sf_mid):
    log = read_table(spark, sf_mid, "request_log")
    stored = fresh_folder(spark, "lookup-test")
    lookup.store_for_lookup(log, stored, folders=16)
    total = len(spark.read.parquet(stored).inputFiles())

    def find(first, last):
        return lookup.look_up_requests(spark, stored, "4417", first, last, folders=16)

    whole = find("2026-03-14 18", "2026-03-15 05")
    assert 0 < files_read(whole) <= total / 8
    assert rows_of(whole) == rows_of(find("2026-03-14 18", "2026-03-14 23")) + rows_of(find("2026-03-15 00", "2026-03-15 05"))
    assert rows_of(spark.read.parquet(stored).select(*log.columns)) == rows_of(log)
    assert find("2027-01-01 00", "2027-01-02 00").count() == 0


def test_episodes_across_slots_ties_and_session_breaks(spark):
    """U is an eligible request without a partner match, M one with, X any other kept request."""
    minute = 60_000

    def requests(visitor, *events):
        kinds = {"U": ("", "0"), "M": ("", "2"), "X": ("GEO", "2")}
        return [
            {"lex_id": visitor, "pid": "1", "utc_time": str(1_773_446_400_000 + at * minute), "req_filter_reasons": kinds[k][0],
             "partner_uids_count": kinds[k][1], "date_utc": "2026-03-14", "hour_utc": "00"}
            for k, at in events
        ]

    rows = requests("a", ("M", 1), ("U", 29), ("U", 31), ("X", 45), ("M", 61), ("M", 62), ("U", 62), ("M", 90), ("U", 91))
    rows += requests("b", ("U", 0), ("M", 31)) + requests("c", ("U", 0), ("X", 30), ("M", 60)) + requests("", ("U", 0), ("M", 1))
    found = episodes.session_match_episodes(enriched_requests(made_up_log(spark, rows[::-1])))
    start = 1_773_446_400_000
    got = {(r[0], r[1], r[2], r[3], r[4], (r[5] - start) // minute, (r[6] - start) // minute) for r in found.collect()}
    assert got == {("a", 1, 1, 2, 1, 29, 61), ("a", 1, 2, 1, 2, 62, 62), ("c", 1, 1, 1, 1, 0, 60)}
