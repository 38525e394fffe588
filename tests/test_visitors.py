"""Visitor histories over a few made-up requests, with results worked out by hand."""

from hourtally.operators import models, visitors
from hourtally.plans import catalog
from hourtally.schema import LOG_COLUMNS


def made_up_log(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in LOG_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in LOG_COLUMNS))


def test_audience_overlap(spark):
    seen = [("1", "a"), ("1", "a"), ("1", "b"), ("2", "b"), ("2", "c"), (" 2", "b"), ("3", ""), ("3", None), ("1", "")]
    got = visitors.publisher_audience_overlap(spark.createDataFrame(seen, "pid string, lex_id string")).collect()
    assert {tuple(r) for r in got} == {(" 2", "1", 1, 2, 1, 0.5), (" 2", "2", 1, 2, 1, 0.5), ("1", "2", 2, 2, 1, 1 / 3)}


def test_purge_covers_all_rows_of_a_visitor_and_is_stable(spark):
    log = made_up_log(spark, [
        {"lex_id": "a", "ip_address": "x", "us_privacy": "1YN"},
        {"lex_id": "a", "ip_address": None, "us_privacy": "1Yy"},
        {"lex_id": None, "ip_address": "y", "us_privacy": "1NY"},
        {"lex_id": "b", "ip_address": "x", "us_privacy": None},
        {"lex_id": "", "ip_address": "z", "us_privacy": "1Y"},
    ])
    purged = visitors.purge_opted_out(log)
    want = sorted([("", ""), ("", None), (None, ""), ("b", "x"), ("", "z")], key=str)
    assert sorted([(r.lex_id, r.ip_address) for r in purged.collect()], key=str) == want
    assert sorted(map(str, visitors.purge_opted_out(purged).collect())) == sorted(map(str, purged.collect()))


def test_crawlers_need_enough_rows_and_bounces(spark):
    rows = [{"lex_id": "half", "req_filter_reasons": "BOUNCE" if i % 2 else None} for i in range(20)]
    rows += [{"lex_id": "few", "req_filter_reasons": "BOUNCE"}] * 19 + [{"lex_id": "", "req_filter_reasons": "BOUNCE"}] * 30
    rows += [{"lex_id": "good", "req_filter_reasons": "BOUNCE" if i < 9 else "BOUNCE,GEO"} for i in range(20)]
    assert [r.lex_id for r in visitors.bouncing_crawlers(made_up_log(spark, rows)).collect()] == ["half"]


def test_generated_records_are_sorted_by_key(spark, sf_small):
    rows = sorted(catalog.generate_and_sort(spark, sf_small).collect())
    assert [r.position for r in rows] == list(range(len(rows))) == sorted(r.row_id for r in rows)
    assert all(bytes(a.key) <= bytes(b.key) for a, b in zip(rows, rows[1:]))


def test_clusters_take_negative_partner_counts(spark):
    rows = [{"lex_id": f"v{i}", "pid": "1", "date_utc": "2026-03-14", "hour_utc": "07", "req_filter_reasons": "", "partner_uids_count": str(i - 3)} for i in range(6)]
    found = models.visitor_clusters(made_up_log(spark, rows), k=2).collect()
    assert {r.lex_id: r.mean_partner_ids for r in found} == {f"v{i}": i - 3.0 for i in range(6)}
    by_count = [r.scaled[-1] for r in sorted(found, key=lambda r: r.mean_partner_ids)]
    assert by_count == sorted(set(by_count))
