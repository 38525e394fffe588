"""Positional CSV parsing agrees with a plain left-to-right reading."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourtally.sources import csv_lines
from tests.conftest import data_root
from tests.plain_parsers import FIELDS, positional, split_line

# Lines made up for the test: quoting, stray quotes, blanks, CR endings, BOM.
ODD_LINES = [
    "",
    "a",
    "a,",
    ",a",
    ",,",
    'a,"b,c',
    '"ab""',
    '"js-tag "beta ""beta"""',
    'x,"say ""hi""",y',
    "\ufeffutc_time,pid\r",
    'a,b"c,d',
    '"",""',
    '"a""b",c\r',
    "1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20",
    '",',
    '"a,,',
    "a,b\r\r",
    "\r",
    'x,"y\nz",w',
]


def test_split_line_examples():
    assert split_line("") == ([""], False)
    assert split_line('a,"b,c') == (["a", "b,c"], True)
    assert split_line('"ab""') == (['ab"'], True)
    assert split_line('x,"say ""hi""",y') == (["x", 'say "hi"', "y"], False)


def _compare(spark, lines):
    df = spark.createDataFrame([(i, "d", l) for i, l in enumerate(lines)], "line_id long, dir string, line string")
    parsed = csv_lines.parse_lines(df, ["line_id"]).collect()
    assert len(parsed) == len(lines)
    for r in parsed:
        want = positional(lines[r.line_id])
        got = {k: r[k] for k in FIELDS + ["n_fields", "unclosed"]}
        assert got == want, (lines[r.line_id], got, want)


def test_odd_lines(spark):
    _compare(spark, ODD_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_landed_lines(spark, folder):
    df = spark.read.parquet(str(data_root() / folder / "request_lines.parquet"))
    _compare(spark, [r.line for r in df.orderBy("line_id").collect()])


def test_ragged_scan_columns(spark):
    df = spark.createDataFrame([(1, "d", "a,b")], "line_id long, dir string, line string")
    out = csv_lines.ragged_csv_scan(df)
    assert out.columns == ["line_id", "dir", *FIELDS, "n_fields"]
    row = out.collect()[0]
    assert (row.utc_time, row.pid, row.root_domain, row.n_fields) == ("a", "b", None, 2)


def test_wellformed_split_is_exact(spark):
    lines = ODD_LINES + [",".join(["x"] * 16), ",".join(["x"] * 15) + ',"open']
    df = spark.createDataFrame([(i, "d", l) for i, l in enumerate(lines)], "line_id long, dir string, line string")
    accepted, rejected = csv_lines.wellformed_csv_scan(df)
    acc = {r.line_id for r in accepted.collect()}
    rej = {r.line_id: r.reason for r in rejected.collect()}
    assert acc.isdisjoint(rej) and acc | set(rej) == set(range(len(lines)))
    for i, l in enumerate(lines):
        fields, unclosed = split_line(l)
        if unclosed:
            assert rej[i] == "unclosed_quote"
        elif len(fields) < 16:
            assert rej[i] == "short"
        else:
            assert i in acc
    assert accepted.where(F.col("line_id") == len(lines) - 2).count() == 1


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"\r\n\ufeff', max_size=30), min_size=1, max_size=60))
def test_random_lines(spark, lines):
    _compare(spark, lines)
