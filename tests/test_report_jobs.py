"""Report jobs over landed lines agree with DuckDB over a plain-Python parse."""

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourtally.functions.hours import directory_hour_label
from hourtally.operators.enrich import enriched_requests
from hourtally.operators.report import hourly_report
from hourtally.plans import catalog, jobs
from hourtally.schema import LOG_COLUMNS
from tests.conftest import data_root, rows_of
from tests.plain_parsers import FIELDS, hour_label, positional


def _lines_as_log(data_dir, wellformed_only=False):
    lines = duckdb.sql(f"SELECT dir, line FROM read_parquet('{data_dir}/request_lines.parquet')").fetchall()
    rows = []
    for d, line in lines:
        label = hour_label(d)
        if label is None:
            continue
        rec = positional(line)
        if wellformed_only and (rec["unclosed"] or rec["n_fields"] < 16):
            continue
        rows.append({**{f: rec[f] for f in FIELDS}, "date_utc": label[:10], "hour_utc": label[11:13]})
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=FIELDS + ["date_utc", "hour_utc"]).astype(object)
    con.register("request_log", frame)
    return con


@pytest.fixture(scope="module")
def mid():
    return str(data_root() / "sf0.01")


def test_failed_directories(spark, mid):
    lines = spark.read.parquet(f"{mid}/request_lines.parquet")
    got = {r.dir for r in jobs.failed_directories(lines).collect()}
    want = {r.dir for r in lines.select("dir").distinct().collect() if hour_label(r.dir) is None}
    assert got == want and got


PATHS = {
    "raw/dateUTC=2022-08-05/hourUTC=01": "2022-08-05 01:00:00.0",
    "raw/dateUTC=2022-08-05/hourUTC=01/": "2022-08-05 01:00:00.0",
    "raw/2022-08-05/23": "2022-08-05 23:00:00.0",
    "raw/a=b=2022-8-5/h=1": "2022-08-05 01:00:00.0",
    "raw/dateUTC=2022-03-13/hourUTC=02": "2022-03-13 02:00:00.0",
    "raw/dateUTC=2022-08-05/hourUTC=24": None,
    "raw/dateUTC=2022-08-05/hourUTC=*": None,
    "raw/dateUTC=2022-08-05": None,
    "raw": None,
    "raw/dateUTC=2026-02-30/hourUTC=01": None,
    "raw/dateUTC=2026-02-28/hourUTC=__HIVE_DEFAULT_PARTITION__": None,
}


def test_directory_labels(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "dir string")
    got = {r.dir: r.q for r in df.select("dir", directory_hour_label(F.col("dir")).alias("q")).collect()}
    assert got == PATHS
    assert {p: hour_label(p) for p in PATHS} == PATHS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_hour_labels(spark, folder):
    out = catalog.run_hour_labels(spark, str(data_root() / folder)).collect()
    assert out
    for r in out:
        assert r.qtime == hour_label(r.input_dir)
        assert r.valid == (r.qtime is not None)


def test_landed_files_report(spark, mid, tmp_path):
    """Raw CSV files in hour folders give the same report as the table of their lines."""
    from hourtally.sources.csv_lines import read_landed_lines

    table = spark.read.parquet(f"{mid}/request_lines.parquet")
    folders = [r.dir for r in table.select("dir").distinct().orderBy("dir").limit(6).collect()]
    picked = table.where(F.col("dir").isin(folders))
    root = tmp_path / "landing"
    for d in folders:
        rel = d.split("/landing/", 1)[-1]
        for f in [r.file_name for r in picked.where(F.col("dir") == d).select("file_name").distinct().collect()]:
            lines = [r.line for r in picked.where((F.col("dir") == d) & (F.col("file_name") == f)).orderBy("line_no").collect()]
            path = root / rel / f
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    landed = read_landed_lines(spark, str(root))
    assert landed.select("dir").distinct().count() == len(folders)
    got = rows_of(jobs.report_from_lines(landed))
    relabelled = picked.withColumn("dir", F.concat(F.lit("x/"), F.regexp_extract("dir", r"/landing/(.*)$", 1)))
    assert got == rows_of(jobs.report_from_lines(relabelled))
    assert got


def _made_up_lines(spark, reason):
    """One request in one hour, made up for the test; its filter reason decides whether it is kept."""
    line = f"1773558000000,7,a.example.com,g1,192.0.2.1,1YN,0,3,{reason},US,CA,desktop,Chrome,1.0,true,web"
    return spark.createDataFrame([("x/dateUTC=2026-03-15/hourUTC=07", line)], "dir string, line string")


def _made_up_requests(spark, *requests):
    """Request rows made up for the test, one visitor's: (file_name, partner_uids_count, req_filter_reasons)."""
    fixed = {c: "1" for c in LOG_COLUMNS} | {"date_utc": "2026-03-15", "hour_utc": "07"}
    varied = ("file_name", "partner_uids_count", "req_filter_reasons")
    rows = [tuple((fixed | dict(zip(varied, r)))[c] for c in LOG_COLUMNS) for r in requests]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOG_COLUMNS))


def test_a_run_that_cannot_write_is_recorded_as_failed(spark, tmp_path):
    # Two made-up runs over one made-up folder; a plain file stands where the first would write.
    lines = _made_up_lines(spark, "")
    folder = lines.first().dir
    script = next(iter(jobs.SCRIPT_FORMATS))
    runs = spark.createDataFrame(
        [("r1", script, folder, "blocked", "2026-03-16"), ("r2", script, folder, "free", "2026-03-16")],
        "run_id string, script string, input_dir string, output_dir string, submitted_at string",
    )
    (tmp_path / "file").write_text("")
    targets = {"blocked": str(tmp_path / "file" / "out"), "free": str(tmp_path / "out")}
    result = jobs.launch_report_runs(spark, runs, lines, targets.get, str(tmp_path / "outcomes"))
    outcomes = {r.run_id: r for r in spark.read.parquet(str(tmp_path / "outcomes")).collect()}
    assert outcomes["r1"].status == "failed" and outcomes["r1"].failure.startswith("write_failed")
    assert outcomes["r2"].status == "succeeded" and outcomes["r2"].failure is None
    assert {r.run_id for r in result.collect()} == {"r2"}


def test_kept_and_quarantined_requests_are_the_whole_log(spark, mid):
    log = spark.read.parquet(f"{mid}/request_log.parquet")
    quarantined = catalog.rejected_requests(spark, mid)
    assert quarantined.count() > 0
    assert quarantined.count() + catalog.kept_requests(spark, mid).count() == log.count()
