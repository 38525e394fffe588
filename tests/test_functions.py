"""Column functions agree with plain-Python statements of the same rules."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourtally.functions.hours import label_hours
from hourtally.functions.text import cookie_state, is_blank, lenient_int, normalize_browser

BLANKS = "".join(chr(c) for c in range(0x21))
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def plain_int(raw):
    if raw is None:
        return None
    t = raw.strip(BLANKS)
    if not NUMBER.fullmatch(t) or not t.isascii():
        return None
    try:
        value = int(Decimal(t))
    except (InvalidOperation, OverflowError):
        return None
    return value if -(2**31) <= value < 2**31 else None


def plain_cookie(raw):
    if raw is None or raw.strip(BLANKS) == "":
        return "U"
    return {"true": "C", "false": "CL"}.get(raw.lower())


def plain_browser(raw):
    names = {n.lower(): n for n in ["Chrome", "Safari", "Firefox", "Edge", "Opera", "IE"]}
    return names.get((raw or "").strip(BLANKS).lower(), "Other")


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


# Made-up inputs around the number rules: signs, fractions, exponents, padding, junk.
EDGE_NUMBERS = [
    None, "", " ", "\t", "0", "7", " 3", "3 ", "+5", "-1", "2.9", "-2.9", ".5", "5.", "1e3", "1E-2",
    "2147483647", "2147483648", "-2147483648", "-2147483649", "99999999999", "abc", "NaN", "inf",
    "1e400", "00000000000000000012", "2.99999999999999999999", "1.5e2", "--1", "1 2", "٣", "1\n",
]


def test_lenient_int_edges(spark):
    assert _apply(spark, EDGE_NUMBERS, lenient_int) == [plain_int(v) for v in EDGE_NUMBERS]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE \t", max_size=14), min_size=1, max_size=40))
def test_lenient_int_random(spark, values):
    assert _apply(spark, values, lenient_int) == [plain_int(v) for v in values]


def test_cookie_and_browser(spark):
    # Made-up raw values of the cookie and browser fields.
    cookies = [None, "", " ", "\t", "true", "TRUE", "False", "yes", "1", "null", " true"]
    assert _apply(spark, cookies, cookie_state) == [plain_cookie(v) for v in cookies]
    browsers = [None, "", "Chrome", "chrome ", " SAFARI", "Edge\t", "ie", "IE11", " Chrome", "Opera"]
    assert _apply(spark, browsers, normalize_browser) == [plain_browser(v) for v in browsers]
    assert _apply(spark, browsers, lambda c: normalize_browser(normalize_browser(c))) == [
        plain_browser(v) for v in browsers
    ]


def test_is_blank(spark):
    values = [None, "", " ", "\t", "\x00", "  ", "a", " a "]
    assert _apply(spark, values, is_blank) == [v is None or v.strip(BLANKS) == "" for v in values]


def test_browser_function_may_be_a_pandas_udf(spark, sf_small):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    from hourtally.operators.enrich import enriched_requests
    from hourtally.operators.report import hourly_report
    from tests.conftest import rows_of

    @pandas_udf("string")
    def lower_in_pandas(s: pd.Series) -> pd.Series:
        return s.str.lower()

    log = spark.read.parquet(f"{sf_small}/request_log.parquet")
    with_udf = hourly_report(enriched_requests(log, browser_fn=lower_in_pandas))
    native = hourly_report(enriched_requests(log, browser_fn=F.lower))
    assert rows_of(with_udf) == rows_of(native)


# Made-up path segments: valid and invalid dates and hours, key prefixes, blanks.
SEGMENTS = [
    "dateUTC=2026-03-15", "2026-3-5", "2026-02-30", "2024-02-29", "2023-02-29", "hourUTC=07", "7", "24",
    "23", "0", "*", "", "a=b=2026-1-1", "h=1", "=", "2026-13-01", "12026-01-01", "2026-1-1 ", "hourUTC=007",
    "__HIVE_DEFAULT_PARTITION__", "hdfs:",
]


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from(SEGMENTS), max_size=5), st.sampled_from(["", "/", "//"])),
        min_size=1,
        max_size=50,
    )
)
def test_folder_labels_random(spark, parts):
    from hourtally.functions.hours import directory_hour_label, hour_label, path_hour_parts
    from tests.plain_parsers import hour_label as plain_label

    paths = ["/".join(segs) + tail for segs, tail in parts]
    df = spark.createDataFrame([(p,) for p in paths], "dir string")
    d, h = path_hour_parts(F.col("dir"))
    rows = df.select("dir", directory_hour_label(F.col("dir")).alias("a"), hour_label(d, h).alias("b")).collect()
    for r in rows:
        assert r.a == r.b == plain_label(r.dir), r.dir


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=10**12, max_value=10**13 - 1), min_size=1, max_size=100))
def test_event_hour_labels_random(spark, millis):
    from datetime import datetime, timezone

    from hourtally.functions.hours import event_hour_label, event_millis

    df = spark.createDataFrame([(str(m),) for m in millis], "utc_time string")
    got = [r.q for r in df.select(event_hour_label(event_millis(F.col("utc_time"))).alias("q")).collect()]
    want = [datetime.fromtimestamp(m // 1000, tz=timezone.utc).strftime("%Y-%m-%d %H:00:00.0") for m in millis]
    assert got == want


def test_line_separators_are_neither_blank_nor_part_of_a_number(spark):
    separators = ["\u0085", "\u2028", "\u2029"]
    assert _apply(spark, separators, is_blank) == [False] * 3
    assert _apply(spark, ["5" + s for s in separators] + ["1.5e1" + s for s in separators], lenient_int) == [None] * 6


def test_hour_arithmetic_skips_folders_without_an_hour(spark):
    assert _apply(spark, ["2026-03-15 __HIVE_DEFAULT_PARTITION__:00:00.0", "1970-01-02 03:00:00.0"], label_hours) == [None, 27]
