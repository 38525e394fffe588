"""Views without exact SQL: bounds, brute force and held-out checks."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourtally.operators import models
from hourtally.operators.enrich import enriched_requests
from hourtally.plans import catalog
from tests.conftest import duck, library_sql


@pytest.fixture(scope="module")
def enriched_rows(sf_mid):
    con = duck(sf_mid)
    return con.execute(library_sql("enriched_requests")).fetch_df()


def test_total_order_sort_properties(spark, sf_mid):
    out = catalog.total_order_sort(spark, sf_mid).orderBy("position").collect()
    source = spark.read.parquet(f"{sf_mid}/sort_records.parquet").collect()
    assert [r.position for r in out] == list(range(len(source)))
    keys = [bytes(r.key) for r in out]
    assert keys == sorted(keys)
    assert sorted((r.row_id, bytes(r.key), bytes(r.value)) for r in out) == sorted(
        (r.row_id, bytes(r.key), bytes(r.value)) for r in source
    )


def test_propensity_beats_chance_on_held_out(spark, sf_mid):
    scored = catalog.response_propensity_model(spark, sf_mid).where(F.col("split") == "test")
    pdf = scored.select("response_count", "probability").toPandas()
    pos = pdf[pdf.response_count == 1].probability.to_numpy()
    neg = pdf[pdf.response_count == 0].probability.to_numpy()
    auc = ((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean())
    assert auc > 0.55, auc


def test_clusters_assign_nearest_centroid(spark, sf_mid):
    rows = catalog.visitor_clusters(spark, sf_mid).collect()
    import numpy as np

    x = np.array([r.scaled for r in rows])
    labels = np.array([r.cluster for r in rows])
    centroids = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() > 0.95


def test_forecast_of_a_day_left_out(spark, sf_mid):
    enriched = enriched_requests(spark.read.parquet(f"{sf_mid}/request_log.parquet"))
    series = catalog.pid_hourly_series(spark, sf_mid)
    last_day = series.agg(F.max(F.substring("qtime", 1, 10))).first()[0]
    earlier = models.hourly_volume_forecast(enriched.where(~F.col("qtime").startswith(last_day))).collect()
    forecast = {(r.pid, r.qtime): r.forecast_requests for r in earlier}
    actual = [(r.pid, r.qtime, r.requests) for r in series.where(F.col("qtime").startswith(last_day)).collect()]
    mean = sum(n for _, _, n in actual) / len(actual)
    assert {q for _, q in forecast} == {q for _, q, _ in actual}
    assert sum(abs(forecast.get((p, q), 0) - n) for p, q, n in actual) < sum(abs(mean - n) for _, _, n in actual)


def test_forecast_ignores_a_day_observed_in_part(spark):
    # Made-up requests: two an hour for a day, then one hour of the next day.
    hours = [f"2026-03-14 {h:02d}:00:00.0" for h in range(24)] * 2 + ["2026-03-15 00:00:00.0"]
    columns = "pid string, qtime string, req_filter_reasons_count int, response_count int"
    rows = models.hourly_volume_forecast(spark.createDataFrame([("7", q, 1, 0) for q in hours], columns)).collect()
    assert {(r.qtime[:10], r.forecast_requests) for r in rows} == {("2026-03-16", 2.0)} and len(rows) == 24


def test_every_eligible_request_is_scored(spark, sf_small):
    enriched = enriched_requests(spark.read.parquet(f"{sf_small}/request_log.parquet"))
    scored = models.response_propensity(enriched, training_rows=300)
    assert scored.count() == enriched.where("req_filter_reasons_count = 1").count()
    assert scored.where("probability is null").isEmpty()


def test_clean_report_drops_only_flagged_visitors(spark, sf_mid):
    flagged = {r.lex_id for r in catalog.bot_visitor_scores(spark, sf_mid).where("likely_crawler").collect()}
    assert flagged
    full = catalog.hourly_report_table(spark, sf_mid).agg(F.sum("total_requests")).first()[0]
    clean = catalog.clean_hourly_report(spark, sf_mid).agg(F.sum("total_requests")).first()[0]
    log = spark.read.parquet(f"{sf_mid}/request_log.parquet")
    dropped = enriched_requests(log).where(F.col("lex_id").isin(list(flagged))).where(F.col("utc_time").isNotNull()).count()
    assert clean == full - dropped


def test_generated_records_sort_in_order(spark, tmp_path):
    from hourtally.operators import sort

    records = sort.generate_records(spark, 1000)
    keys = sorted(bytes(r.key).hex() for r in records.collect())
    assert len(set(keys)) == 1000
    assert (keys[0], keys[-1]) == ("00411460f7c92d2124a6", "ffeabd223de0d4eacb9a")
    out = sort.total_order_sort(spark, records, str(tmp_path / "sorted"), partitions=4).orderBy("position").collect()
    assert [bytes(r.key).hex() for r in out] == keys
    assert all(len(bytes(r.value)) == 90 for r in out)


def test_components_on_a_long_chain(spark):
    from hourtally.operators.components import min_label_components

    # Made-up graph: visitors v00..v39 chained through shared groups, plus a loner.
    names = [f"v{i:02d}" for i in range(40)] + ["zz"]
    links = [(names[i], f"g{i}") for i in range(39)] + [(names[i + 1], f"g{i}") for i in range(39)]
    nodes = spark.createDataFrame([(n,) for n in names], "lex_id string")
    edges = spark.createDataFrame(links, "lex_id string, grp string")
    got = {r.lex_id: r.component for r in min_label_components(nodes, edges).collect()}
    assert got == {**{n: "v00" for n in names[:40]}, "zz": "zz"}
