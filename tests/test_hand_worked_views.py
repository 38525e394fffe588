"""Views over seven made-up requests, with every result worked out by hand."""

from collections import Counter

import pytest

from hourtally.operators import analytics
from hourtally.operators.enrich import enriched_requests
from tests.test_visitors import made_up_log

DAY, TEN, ELEVEN = "2026-03-14", "2026-03-14 10:00:00.0", "2026-03-14 11:00:00.0"
FIELDS = ["pid", "lex_id", "root_domain", "hour_utc", "req_filter_reasons", "partner_uids_count", "ip_address", "has_cookie", "browser", "us_privacy"]
REQUESTS = [
    ("1", "a", "x", "10", "", "2", "i", "true", "chrome", ""),
    ("1", "a", "x", "10", "", "0", "i", "TRUE", " Chrome ", None),
    ("1", "b", "", "11", "GEO", "3", "unknown", None, None, None),
    ("1", None, None, "11", "", "abc", "i", "x", None, None),
    ("2", "a", "x", "11", "", None, "i", "False", None, None),
    ("2", "", "", "11", "", "1", " ", "", None, None),
    ("1", "c", "x", "10", "BOUNCE", "1", "i", "true", None, None),
]
RESULTS = {
    "pid_daily_summary": [("1", DAY, 4, 3, 1, 2, 2, 5), ("2", DAY, 2, 2, 1, 2, 2, 1)],
    "response_rate_by_pid": [("1", 3, 1, 1 / 3), ("2", 2, 1, 0.5)],
    "top_domains_per_hour": [(TEN, 1, "x", 2), (ELEVEN, 1, "", 2), (ELEVEN, 2, "x", 1)],
    "top_visitors_per_pid_day": [("1", DAY, 1, "a", 2), ("1", DAY, 2, "b", 1), ("2", DAY, 1, "a", 1)],
    "cookie_state_share": [
        (DAY, "1", "C", 2, 0.5), (DAY, "1", "U", 1, 0.25), (DAY, "1", None, 1, 0.25), (DAY, "2", "CL", 1, 0.5), (DAY, "2", "U", 1, 0.5),
    ],
    "browser_mix_daily": [(DAY, "Chrome", 2, 1, 2 / 6), (DAY, "Other", 4, 2, 4 / 6)],
    "partner_count_histogram": [("1", 2, 1), ("1", 0, 1), ("1", 3, 1), ("1", None, 1), ("2", 0, 1), ("2", 1, 1)],
    "privacy_signal_breakdown": [(DAY, "", None, 1, 1, 1), (DAY, None, None, 5, 4, 1)],
    "ip_visitor_fanout": [(DAY, "i", 1, 4)],
    "visitor_frequency_histogram": [(TEN, 2, 1), (ELEVEN, 1, 2)],
    "new_visitors_per_hour": [(TEN, "1", 1, 0), (ELEVEN, "1", 1, 0), (ELEVEN, "2", 0, 1)],
    "pid_hourly_series": [("1", TEN, 2, 2, 1), ("1", ELEVEN, 2, 1, 0), ("2", TEN, 0, 0, 0), ("2", ELEVEN, 2, 2, 1)],
}


@pytest.fixture(scope="module")
def log(spark):
    return made_up_log(spark, [dict(zip(FIELDS, r)) | {"date_utc": DAY, "utc_time": "0"} for r in REQUESTS])


def found(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("view", RESULTS)
def test_view_of_kept_requests(log, view):
    assert found(getattr(analytics, view)(enriched_requests(log))) == Counter(RESULTS[view])


def test_change_from_hour_to_hour(log):
    change = analytics.hour_over_hour_change(analytics.pid_hourly_series(enriched_requests(log)))
    assert found(change) == Counter(
        [("1", TEN, 2, None, None, None), ("1", ELEVEN, 2, 2, 0, 0.0), ("2", TEN, 0, None, None, None), ("2", ELEVEN, 2, 0, 2, None)]
    )


def test_load_counts_bounced_rows(log):
    assert found(analytics.data_center_load(log)) == Counter([(DAY, "10", None, None, 3, 1), (DAY, "11", None, None, 4, 0)])


def test_a_gap_of_exactly_thirty_minutes_stays_in_the_session(spark):
    start, gap = 1_773_446_400_000, 1_800_000
    times = [start, start, start + gap, start + 2 * gap + 1]
    rows = [{"lex_id": "a", "pid": str(i % 2 + 1), "req_filter_reasons": "", "utc_time": str(t), "date_utc": DAY, "hour_utc": "00"} for i, t in enumerate(times)]
    sessions = found(analytics.visitor_sessions(enriched_requests(made_up_log(spark, rows))))
    assert sessions == Counter([("a", 1, start, start + gap, 3, 2), ("a", 2, start + 2 * gap + 1, start + 2 * gap + 1, 1, 1)])
