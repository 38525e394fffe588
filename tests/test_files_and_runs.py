"""File validation and run handling against plain-Python readings."""

from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pytest

from hourtally.plans import catalog
from hourtally.schema import REPORT_SCHEMA
from tests.conftest import data_root
from tests.plain_parsers import hour_label, split_line


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_validation(spark, folder):
    data_dir = str(data_root() / folder)
    lines = duckdb.sql(
        f"SELECT dir, file_name, line_no, line FROM read_parquet('{data_dir}/request_lines.parquet') ORDER BY line_no"
    ).fetchall()
    want = defaultdict(Counter)
    seen = defaultdict(set)
    for d, f, _, line in lines:
        c = want[(d, f)]
        c["lines"] += 1
        body = line[:-1] if line.endswith("\r") else line
        c["crlf_lines"] += line.endswith("\r")
        fields, unclosed = split_line(line)
        c["blank_lines"] += body == ""
        c["header_lines"] += fields[0].removeprefix("\ufeff") == "utc_time"
        c["short_lines"] += body != "" and len(fields) < 16
        c["long_lines"] += len(fields) > 18
        c["unclosed_quote_lines"] += unclosed
        c["repeated_lines"] += line in seen[(d, f)]
        seen[(d, f)].add(line)
    got = catalog.file_validation(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        c = want[(r.dir, r.file_name)]
        assert r.qtime == hour_label(r.dir) and r.valid_hour == (r.qtime is not None)
        for k in ["lines", "crlf_lines", "blank_lines", "header_lines", "short_lines", "long_lines",
                  "unclosed_quote_lines", "repeated_lines"]:
            assert r[k] == c[k], (r.dir, r.file_name, k, r[k], c[k])


def _hours(q):
    return datetime.fromisoformat(q[:19]).timestamp() // 3600


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_output_mismatch(spark, folder):
    data_dir = str(data_root() / folder)
    runs = duckdb.sql(f"SELECT run_id, input_dir, output_dir FROM read_parquet('{data_dir}/report_runs.parquet')").fetchall()
    want = set()
    for run_id, i, o in runs:
        qi, qo = hour_label(i), hour_label(o)
        if qi and qo and qi != qo:
            want.add((run_id, qi, qo, int(_hours(qo) - _hours(qi))))
    assert {tuple(r) for r in catalog.run_output_mismatch(spark, data_dir).collect()} == want
