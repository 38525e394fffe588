"""The curated request table and the journal of submitted runs, over lines made up for the tests."""

from datetime import datetime, timezone

import duckdb
import pytest

from hourtally.operators import curation
from hourtally.plans import catalog, jobs, run_journal
from hourtally.plans.workspace import fresh_folder
from tests.conftest import data_root, duck, rows_of
from tests.plain_parsers import FIELDS, hour_label, positional, split_line

GOOD = "1773500000000,7,a.com,g1,192.0.2.1,1YN,0,3,,US,CA,mobile,Chrome,1.0,TRUE,web"
HOUR = "/log/dateUTC=2026-3-14/hourUTC=9"


def _lines(spark, lines):
    return spark.createDataFrame([(k, d, t) for k, (d, t) in enumerate(lines)], "line_id long, dir string, line string")


def test_each_quarantine_reason_and_retries(spark):
    lines = [
        (HOUR, GOOD), (HOUR + "/", "﻿" + GOOD), (HOUR, GOOD + "\r"), (HOUR, GOOD + ","), (HOUR, GOOD.replace("1773500000000", "")),
        ("/log/dateUTC=2026-03-14/hourUTC=24", '"'), (HOUR, 'a,"open'), (HOUR, ""), (HOUR, "utc_time,pid"), (HOUR, "﻿" + "utc_time" + ",x" * 15), ("/log", GOOD),
        (HOUR, GOOD.replace("TRUE", "yes").replace(",3,", ",2.9,")),
    ]
    root = fresh_folder(spark, "test-curated")
    curation.write_curated(spark, _lines(spark, lines), root + "/requests", root + "/quarantine")
    found = {r.line_id: r for r in spark.read.parquet(root + "/requests").collect()}
    assert {i: r.copies for i, r in found.items()} == {0: 3, 3: 1, 4: 1, 11: 1}
    first = found[0]
    assert (first.qtime, first.partner_uids_count, first.has_cookie, first.host_name, first.req_filter_reasons) == ("2026-03-14 09:00:00.0", 3, True, None, "")
    assert first.event_time.astimezone(timezone.utc) == datetime.fromtimestamp(1773500000, timezone.utc)
    assert (found[3].host_name, found[4].event_time, found[11].has_cookie, found[11].partner_uids_count) == ("", None, None, 2)
    reasons = {r.line_id: r.reason for r in spark.read.parquet(root + "/quarantine").collect()}
    assert reasons == {5: "invalid_hour", 6: "unclosed_quote", 7: "short", 8: "short", 9: "header", 10: "invalid_hour"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curated_table_matches_plain_reading(spark, folder):
    data_dir = str(data_root() / folder)
    groups = {}
    for line_id, place, line in duckdb.sql(f"SELECT line_id, dir, line FROM read_parquet('{data_dir}/request_lines.parquet')").fetchall():
        line = line.removeprefix("﻿")
        fields, unclosed = split_line(line)
        if hour_label(place) and not unclosed and len(fields) >= 16 and fields[0] != "utc_time":
            record = positional(line)
            groups.setdefault((hour_label(place), *[record[f] for f in FIELDS]), []).append(line_id)
    found = {r.line_id: (r.copies, r.qtime, r.pid, r.data_center) for r in catalog.curated_request_table(spark, data_dir).collect()}
    assert found == {min(ids): (len(ids), key[0], key[1 + FIELDS.index("pid")], key[1 + FIELDS.index("data_center")]) for key, ids in groups.items()}


def _runs(spark):
    at = lambda hour: datetime(2026, 3, 15, hour)
    rows = [
        (1, "jobs/report_hourly_orc.pig", HOUR, "hdfs:///out/a", at(1)), (2, "jobs/report_hourly_csv.pig", HOUR + "/", "hdfs:///out/a", at(2)),
        (3, "jobs/report_hourly_orc.pig", "/log/2026-03-14/10", "hdfs:///out/b", at(3)), (4, "other.pig", "/log", None, at(4)),
        (5, "other.pig", HOUR, None, at(5)), (6, "other.pig", HOUR, "hdfs:///out/c", at(6)), (7, "jobs/report_hourly_orc.pig", HOUR, "bad", at(7)),
    ]
    return jobs.run_outcomes(spark.createDataFrame(rows, "run_id long, script string, input_dir string, output_dir string, submitted_at timestamp"))


def test_outcomes_of_all_kinds_and_a_restart(spark, tmp_path, monkeypatch):
    (tmp_path / "file").write_text("no folder")
    target_of = lambda d: str(tmp_path / "file" / "x") if d == "bad" else str(tmp_path / d.split("://")[1].lstrip("/"))
    lines, journal, runs = _lines(spark, [(HOUR, GOOD), (HOUR, GOOD), (HOUR, "")]), str(tmp_path / "journal"), _runs(spark)

    publish, published = run_journal._publish, []

    def stopping(spark, staged, target, run):
        if len(published) == 1:
            raise KeyboardInterrupt  # As if the job were stopped between two runs.
        published.append(run["run_id"])
        publish(spark, staged, target, run)

    monkeypatch.setattr(run_journal, "_publish", stopping)
    monkeypatch.setattr(run_journal, "PUBLISH_THREADS", 1)
    with pytest.raises(KeyboardInterrupt):
        run_journal.carry_out_runs(spark, runs, lines, target_of, journal)
    recorded = {r.run_id for r in run_journal.read_journal(spark, runs, journal).collect()}
    assert recorded == {4, 5, 6, *published}

    again = []
    monkeypatch.setattr(run_journal, "_publish", lambda *a: (again.append(a[3]["run_id"]), publish(*a)))
    run_journal.carry_out_runs(spark, runs, lines, target_of, journal)
    assert sorted(again + published) == [1, 2, 3, 7]
    found = {r.run_id: (r.qtime and r.qtime[11:13], r.outcome, r.reason, r.report_rows) for r in run_journal.read_journal(spark, runs, journal).collect()}
    assert found == {
        1: ("09", "succeeded", None, 1), 2: ("09", "succeeded", None, 1), 3: ("10", "succeeded", None, 0), 4: (None, "failed", "invalid_hour", None),
        5: ("09", "failed", "no_output_dir", None), 6: ("09", "failed", "unknown_script", None), 7: ("09", "failed", "write_failed", None),
    }
    # The later run's CSV took the place of the earlier run's ORC files.
    assert [r.value for r in spark.read.text(str(tmp_path / "out" / "a")).collect()] == ["2026-03-14 09:00:00.0,7,a.com,US,mobile,Chrome,C,web,,2,2,2,3,6"]
    run_journal.carry_out_runs(spark, runs, lines, target_of, journal)
    assert len(again + published) == 4


def test_runs_of_one_report_share_its_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(run_journal, "fresh_folder", lambda spark, purpose: str(tmp_path / purpose))
    scripts = ["orc", "csv", "csv", "orc", "csv", "orc"]
    rows = [(k, f"jobs/report_hourly_{s}.pig", HOUR, "out", datetime(2026, 3, 15, k)) for k, s in enumerate(scripts)]
    runs = jobs.run_outcomes(spark.createDataFrame(rows, "run_id long, script string, input_dir string, output_dir string, submitted_at timestamp"))
    run_journal.carry_out_runs(spark, runs, _lines(spark, [(HOUR, GOOD)]), lambda d: str(tmp_path / d), str(tmp_path / "journal"))
    recorded = run_journal.read_journal(spark, runs, str(tmp_path / "journal")).collect()
    assert sorted((r.run_id, r.outcome, r.report_rows) for r in recorded) == [(k, "succeeded", 1) for k in range(6)]
    assert [r.pid for r in spark.read.orc(str(tmp_path / "out")).collect()] == ["7"]
    # One file for each format, in the output folder or still in staging.
    written = [*tmp_path.glob("out/part-*"), *tmp_path.glob("staged-runs/*/*=*/part-*")]
    assert len(written) == 2


def test_report_rows_add_up_to_the_launched_reports(spark, sf_small):
    outcomes = catalog.report_run_outcomes(spark, sf_small)
    con = duck(sf_small)
    con.register("outcomes", outcomes.toPandas())
    total = con.execute("""
        SELECT sum(rows) FROM (SELECT arg_max(report_rows, (submitted_at, run_id)) AS rows
        FROM outcomes JOIN report_runs USING (run_id) WHERE outcome = 'succeeded' GROUP BY output_dir)""").fetchone()[0]
    assert outcomes.count() == con.execute("SELECT count(*) FROM report_runs").fetchone()[0]
    assert sum(rows_of(catalog.report_run_launch(spark, sf_small)).values()) == total > 0
