"""Learned and scored views: visitor behaviour, crawler scores, propensity, forecast.

Features are plain aggregates (combined map-side, so a crawler with a huge
share of the rows costs no more than any visitor), global statistics are
scalar subqueries, and models are Spark ML estimators that fit by
distributed aggregation.  Nothing is collected to the Spark driver but fitted
model coefficients and centroids.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.hours import hours_label, label_hours
from hourtally.operators.analytics import pid_hourly_series, usable_address, visitor
from hourtally.operators.enrich import enrich, folder_hour_label
from hourtally.plans.workspace import checkpoint_root

BEHAVIOUR = [
    "requests",
    "active_hours",
    "requests_per_hour",
    "publishers",
    "devices",
    "addresses",
    "shared_address_visitors",
    "bounce_share",
    "mean_partner_ids",
]


def visitor_behaviour(log: DataFrame) -> DataFrame:
    """One row per visitor token with behaviour features over all its rows.

    Bounced and filtered rows count too (a crawler's bounce share is a
    signal); the partner id mean uses the report's lenient count.
    """
    rows = enrich(log, folder_hour_label(), carry=("date_utc",)).where(visitor().isNotNull())
    rows = rows.withColumn("_bounced", (F.col("req_filter_reasons") == F.lit("BOUNCE")).cast("int"))
    per_visitor = rows.groupBy("lex_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("qtime").alias("active_hours"),
        F.count_distinct("pid").alias("publishers"),
        F.count_distinct("device").alias("devices"),
        F.count_distinct("ip_address").alias("addresses"),
        F.coalesce(F.avg("_bounced"), F.lit(0.0)).alias("bounce_share"),
        F.coalesce(F.avg("partner_uids_count"), F.lit(0.0)).alias("mean_partner_ids"),
    )
    seen = rows.where(usable_address()).select("lex_id", "date_utc", "ip_address").distinct()
    fanout = seen.groupBy("date_utc", "ip_address").agg(F.count(F.lit(1)).alias("_sharing"))
    shared = seen.join(fanout, ["date_utc", "ip_address"]).groupBy("lex_id").agg(
        F.max("_sharing").alias("shared_address_visitors")
    )
    out = per_visitor.join(shared, "lex_id", "left").fillna(0, subset=["shared_address_visitors"])
    return out.withColumn("requests_per_hour", F.col("requests") / F.col("active_hours")).select(
        "lex_id", *BEHAVIOUR
    )


def _stable(df: DataFrame) -> DataFrame:
    """Checkpoint a table that several passes read (statistics, model fits)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _standardised(features: DataFrame, cols: list[str]) -> dict:
    """z-scores of log1p(feature); all means and deviations in one aggregate row."""
    logs = {c: F.log1p(F.col(c).cast("double")) for c in cols}
    stats = features.agg(
        *[F.avg(x).alias(f"m_{c}") for c, x in logs.items()],
        *[F.stddev_pop(x).alias(f"s_{c}") for c, x in logs.items()],
    ).first()
    out = {}
    for c, x in logs.items():
        mean, std = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        out[c] = (x - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
    return out


# Crawler signals and their weights in the score: presence across the span,
# bounce share, request rate, address sharing and publisher spread.
CRAWLER_WEIGHTS = {
    "active_hours": 1.5,
    "bounce_share": 1.0,
    "requests_per_hour": 1.0,
    "shared_address_visitors": 0.5,
    "publishers": 0.5,
}
# Weighted standard deviations above typical at which the score reaches 0.5.
CRAWLER_EVIDENCE = 8.0


def bot_visitor_scores(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Crawler-likeness per visitor: a logistic of weighted feature z-scores.

    The score passes 0.5 when the weighted evidence exceeds
    ``CRAWLER_EVIDENCE`` standard deviations; ``likely_crawler`` marks scores
    at or above ``threshold`` so reports can exclude those visitors.
    """
    features = _stable(visitor_behaviour(log))
    z = _standardised(features, list(CRAWLER_WEIGHTS))
    total = sum(F.lit(w) * z[c] for c, w in CRAWLER_WEIGHTS.items()) - F.lit(CRAWLER_EVIDENCE)
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
    scored = features.withColumn("score", score)
    return scored.withColumn("likely_crawler", F.col("score") >= F.lit(threshold))


def visitor_clusters(log: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Segment visitors by behaviour with k-means on standardised log features.

    The logarithm keeps the sign of its feature, as logged partner id counts
    can be negative.
    """
    features = visitor_behaviour(log)
    signed = {c: F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double"))) for c in BEHAVIOUR}
    logged = features.select("lex_id", *BEHAVIOUR, *[x.alias(f"_l_{c}") for c, x in signed.items()])
    assembled = _stable(VectorAssembler(inputCols=[f"_l_{c}" for c in BEHAVIOUR], outputCol="_raw").transform(logged))
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=30).fit(scaled)
    out = model.transform(scaled)
    return out.select("lex_id", F.col("cluster").cast("int"), *BEHAVIOUR, vector_to_array("_x").alias("scaled"))


PROPENSITY_INPUTS = ["pid", "root_domain", "country", "device", "browser", "cookie_state", "source", "hour_of_day"]


def response_propensity(enriched: DataFrame, train_share: int = 8, seed: int = 11, training_rows: int = 2_000_000) -> DataFrame:
    """Probability that an eligible request gets a partner match.

    Eligible kept requests are split by a hash of the row (about
    ``train_share``/10 for training, the rest held out), the dimensions are
    hashed into a sparse vector, and a logistic regression is fitted on the
    training part, of which about ``training_rows`` rows at most are used.
    Every eligible request is returned scored, with its split;
    ``response_count`` is NULL where its outcome is unknown.
    """
    eligible = enriched.where(F.col("req_filter_reasons_count") == 1)
    rows = eligible.withColumn("hour_of_day", F.substring("qtime", 12, 2)).withColumn(
        "label", F.col("response_count").cast("double")
    )
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns], F.lit(seed))
    rows = rows.withColumn("_hash", row_hash).withColumn(
        "split", F.when(F.pmod("_hash", F.lit(10)) < train_share, F.lit("train")).otherwise(F.lit("test"))
    )
    hashed = FeatureHasher(inputCols=PROPENSITY_INPUTS, outputCol="features", numFeatures=1 << 14).transform(
        rows.fillna("", subset=PROPENSITY_INPUTS)
    )
    known = hashed.where((F.col("split") == "train") & F.col("label").isNotNull())
    share = min(1.0, training_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("_hash"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = LogisticRegression(maxIter=30, regParam=0.01).fit(_stable(sample.select("features", "label")))
    return model.transform(hashed).select(
        "utc_time",
        "lex_id",
        "qtime",
        *PROPENSITY_INPUTS[:-1],
        "response_count",
        "split",
        vector_to_array("probability")[1].alias("probability"),
    )


def hourly_volume_forecast(enriched: DataFrame) -> DataFrame:
    """Next day's kept requests per pid and hour from the hours seen.

    The forecast for an hour of day is the pid's mean over the observed days
    of its zero-filled hourly series at that hour, scaled by the ratio of the
    last observed day's total to the mean daily total (level adjustment).
    Days observed only in part are left out, unless there is no other day.
    """
    series = _stable(pid_hourly_series(enriched).withColumn("_h", label_hours(F.col("qtime"))))
    series = series.withColumn("_day", F.floor(F.col("_h") / 24)).withColumn("_hod", F.col("_h") % 24)
    first, last = series.select(F.min("_h")).scalar(), series.select(F.max("_h")).scalar()
    next_day = F.floor(last / 24) + 1
    first_full, last_full = F.ceil(first / 24), F.floor((last + 1) / 24) - 1
    series = series.where((last_full < first_full) | F.col("_day").between(first_full, last_full))
    last_day = F.when(last_full < first_full, next_day - 1).otherwise(last_full)
    daily = series.groupBy("pid", "_day").agg(F.sum("requests").alias("_total"))
    level = daily.groupBy("pid").agg(
        F.avg("_total").alias("_mean_total"),
        F.max(F.when(F.col("_day") == last_day, F.col("_total"))).alias("_last_total"),
    )
    profile = series.groupBy("pid", "_hod").agg(F.avg("requests").alias("_mean"))
    joined = profile.join(level, "pid")
    ratio = F.when(F.col("_mean_total") > 0, F.coalesce(F.col("_last_total"), F.col("_mean_total")) / F.col("_mean_total")).otherwise(F.lit(1.0))
    return joined.select(
        "pid",
        hours_label(next_day * 24 + F.col("_hod")).alias("qtime"),
        (F.col("_mean") * ratio).alias("forecast_requests"),
        F.col("_mean").alias("hour_of_day_mean"),
    )




def report_without_crawlers(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The hourly report with visitors flagged as likely crawlers left out.

    Rows of flagged tokens are removed before both aggregation levels by an
    anti join on the token; rows without a visitor token stay.
    """
    from hourtally.operators.enrich import enriched_requests
    from hourtally.operators.report import hourly_report

    flagged = bot_visitor_scores(log, threshold).where(F.col("likely_crawler")).select("lex_id")
    kept = enriched_requests(log).join(flagged, "lex_id", "left_anti")
    return hourly_report(kept)
