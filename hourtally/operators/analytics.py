"""Analytic views over enriched requests.

Every view starts from :func:`hourtally.operators.enrich.enriched_requests`
(kept rows, derived columns, repeated rows counted each time).  The day of a
row is the date of its ``qtime``, that is its folder date.  All views are
plain aggregations, joins and windows; windows only ever run over already
aggregated rows whose number per partition key is bounded by the time span
or by ``k``, never over one visitor's or one publisher's raw rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.hours import event_hour_label, event_millis, hours_label, label_hours
from hourtally.functions.text import is_blank
from hourtally.operators.report import hourly_report
from hourtally.schema import MEASURES

SESSION_GAP_MILLIS = 30 * 60 * 1000


def day() -> Column:
    return F.substring("qtime", 1, 10)


def visitor() -> Column:
    """The visitor token when it names one (non-NULL, non-empty), else NULL."""
    return F.when(F.col("lex_id") != F.lit(""), F.col("lex_id"))


def responses_or_zero() -> Column:
    return F.coalesce(F.sum("response_count"), F.lit(0)).cast("bigint")


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a heavy group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


# ---------------------------------------------------------------------------
# Report variants
# ---------------------------------------------------------------------------


def daily_report(enriched: DataFrame) -> DataFrame:
    """The report at day grain; visitor maxima are taken over the whole day."""
    daily = enriched.withColumn("qtime", day())
    return hourly_report(daily).withColumnRenamed("qtime", "day")


def report_by_event_hour(enriched: DataFrame) -> DataFrame:
    """The report labelled by each request's own event hour (13-digit epoch ms)."""
    millis = event_millis(F.col("utc_time"))
    timed = enriched.withColumn("_ms", millis).where(F.col("_ms").isNotNull())
    return hourly_report(timed.withColumn("qtime", event_hour_label(F.col("_ms"))).drop("_ms"))


def report_rollups(report: DataFrame) -> DataFrame:
    """Report totals per hour, per hour and pid, per hour, pid and country.

    One ``rollup`` aggregation; ``grouping_id`` tells a rolled-up NULL from a
    real NULL country and drops the grand total.
    """
    rolled = report.rollup("qtime", "pid", "country").agg(
        F.grouping_id().alias("_gid"), *[F.sum(m).cast("bigint").alias(m) for m in MEASURES]
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("pid_country"))
        .when(F.col("_gid") == 1, F.lit("pid"))
        .when(F.col("_gid") == 3, F.lit("hour"))
    )
    return rolled.withColumn("level", level).where(F.col("level").isNotNull()).select(
        "level", "qtime", "pid", "country", *MEASURES
    )


# ---------------------------------------------------------------------------
# Publisher series and summaries
# ---------------------------------------------------------------------------


def pid_hourly_series(enriched: DataFrame) -> DataFrame:
    """Requests, eligible and responses per pid for every hour of the span.

    The span (first to last hour with kept rows) is two scalar subqueries;
    each pid's hours are generated with ``sequence`` and the observed counts
    joined on, so hours without traffic read 0.
    """
    hourly = enriched.withColumn("_h", label_hours(F.col("qtime")))
    counts = hourly.groupBy("pid", "_h").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("req_filter_reasons_count").cast("bigint").alias("eligible"),
        responses_or_zero().alias("responses"),
    )
    first = counts.select(F.min("_h")).scalar()
    last = counts.select(F.max("_h")).scalar()
    grid = counts.select("pid").distinct().select("pid", F.explode(F.sequence(first, last)).alias("_h"))
    series = grid.join(counts, ["pid", "_h"], "left").fillna(0, subset=["requests", "eligible", "responses"])
    return series.select("pid", hours_label(F.col("_h")).alias("qtime"), "requests", "eligible", "responses")


def hour_over_hour_change(series: DataFrame) -> DataFrame:
    """Per pid and hour, kept requests against the previous clock hour."""
    w = Window.partitionBy("pid").orderBy(label_hours(F.col("qtime")))
    prev = F.lag("requests").over(w)
    out = series.select("pid", "qtime", "requests", prev.alias("prev_requests"))
    change = F.col("requests") - F.col("prev_requests")
    pct = F.when(F.col("prev_requests") != 0, change.cast("double") / F.col("prev_requests").cast("double"))
    return out.withColumn("change", change).withColumn("pct_change", pct)


def pid_daily_summary(enriched: DataFrame) -> DataFrame:
    """Daily requests, eligible, responses, visitors, domains, partner ids per pid."""
    return enriched.groupBy("pid", day().alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("req_filter_reasons_count").cast("bigint").alias("eligible"),
        responses_or_zero().alias("responses"),
        F.count_distinct("lex_id").alias("visitors"),
        F.count_distinct("root_domain").alias("domains"),
        F.coalesce(F.sum("partner_uids_count"), F.lit(0)).cast("bigint").alias("partner_uids_total"),
    )


def response_rate_by_pid(enriched: DataFrame) -> DataFrame:
    """Responses over eligible requests per pid across the whole log."""
    agg = enriched.groupBy("pid").agg(
        F.sum("req_filter_reasons_count").cast("bigint").alias("eligible"), responses_or_zero().alias("responses")
    )
    rate = F.when(F.col("eligible") != 0, F.col("responses").cast("double") / F.col("eligible").cast("double"))
    return agg.withColumn("response_rate", rate)


def top_domains_per_hour(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` root domains with most kept requests in each hour."""
    counts = enriched.where(F.col("root_domain").isNotNull()).groupBy("qtime", "root_domain").agg(
        F.count(F.lit(1)).alias("requests")
    )
    ranked = top_k(counts, ["qtime"], [F.col("requests").desc(), F.col("root_domain").asc()], k)
    return ranked.select("qtime", F.col("rank").cast("int"), "root_domain", "requests")


def top_visitors_per_pid_day(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most active visitors of each pid per day."""
    counts = (
        enriched.where(visitor().isNotNull())
        .groupBy("pid", day().alias("day"), "lex_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    ranked = top_k(counts, ["pid", "day"], [F.col("requests").desc(), F.col("lex_id").asc()], k)
    return ranked.select("pid", "day", F.col("rank").cast("int"), "lex_id", "requests")


# ---------------------------------------------------------------------------
# Shares and distributions
# ---------------------------------------------------------------------------


def cookie_state_share(enriched: DataFrame) -> DataFrame:
    """Daily share of kept requests by cookie state per pid."""
    counts = enriched.groupBy(day().alias("day"), "pid", "cookie_state").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("day", "pid"))
    return counts.withColumn("share", F.col("requests").cast("double") / total.cast("double"))


def browser_mix_daily(enriched: DataFrame) -> DataFrame:
    """Daily kept requests, distinct visitors and request share per browser."""
    counts = enriched.groupBy(day().alias("day"), "browser").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(visitor()).alias("visitors")
    )
    total = F.sum("requests").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("requests").cast("double") / total.cast("double"))


def partner_count_histogram(enriched: DataFrame) -> DataFrame:
    """Kept requests per pid and derived partner id count (NULL its own value)."""
    return enriched.groupBy("pid", "partner_uids_count").agg(F.count(F.lit(1)).alias("requests"))


def privacy_signal_breakdown(enriched: DataFrame) -> DataFrame:
    """Daily requests, eligible and responses by raw consent and do-not-track."""
    return enriched.groupBy(day().alias("day"), "us_privacy", "dnt").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("req_filter_reasons_count").cast("bigint").alias("eligible"),
        responses_or_zero().alias("responses"),
    )


def data_center_load(log: DataFrame) -> DataFrame:
    """Rows and bounced rows per folder hour, data centre and host, all rows."""
    bounced = F.when(F.col("req_filter_reasons") == F.lit("BOUNCE"), F.lit(1)).otherwise(F.lit(0))
    return log.groupBy("date_utc", "hour_utc", "data_center", "host_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(bounced).cast("bigint").alias("bounced")
    )


def usable_address() -> Column:
    ip = F.col("ip_address")
    return ~is_blank(ip) & (ip != F.lit("unknown"))


def ip_visitor_fanout(enriched: DataFrame) -> DataFrame:
    """Per day and address: distinct visitors sharing it and kept requests."""
    return (
        enriched.where(usable_address())
        .groupBy(day().alias("day"), "ip_address")
        .agg(F.count_distinct(visitor()).alias("visitors"), F.count(F.lit(1)).alias("requests"))
    )


def visitor_frequency_histogram(enriched: DataFrame, cap: int = 10) -> DataFrame:
    """Per hour, visitors by number of kept requests (1..9, and 10 for 10 or more)."""
    per_visitor = enriched.where(visitor().isNotNull()).groupBy("qtime", "lex_id").agg(F.count(F.lit(1)).alias("n"))
    bucketed = per_visitor.select("qtime", F.least(F.col("n"), F.lit(cap)).cast("int").alias("bucket"))
    return bucketed.groupBy("qtime", "bucket").agg(F.count(F.lit(1)).alias("visitors"))


def new_visitors_per_hour(enriched: DataFrame) -> DataFrame:
    """Per hour and pid, visitors first seen in that hour versus returning ones.

    The rows are reduced once to distinct (hour, pid, visitor) triples
    (combined map-side, so a very busy visitor costs no more than a quiet
    one); each visitor's first hour is the minimum over its triples, joined
    back to them.
    """
    triples = enriched.where(visitor().isNotNull()).select("qtime", "pid", "lex_id").distinct()
    first = triples.groupBy("lex_id").agg(F.min("qtime").alias("first_qtime"))
    joined = triples.join(first, "lex_id")
    is_new = (F.col("first_qtime") == F.col("qtime")).cast("bigint")
    return joined.groupBy("qtime", "pid").agg(
        F.sum(is_new).alias("new_visitors"), F.sum(F.lit(1) - is_new).cast("bigint").alias("returning_visitors")
    )


def domain_partner_coverage(enriched: DataFrame) -> DataFrame:
    """Per domain, the share of its visitors with at least one partner id matched."""
    per_visitor = (
        enriched.where(F.col("root_domain").isNotNull() & visitor().isNotNull())
        .groupBy("root_domain", "lex_id")
        .agg(F.max(F.when(F.col("partner_uids_count") > 0, F.lit(1)).otherwise(F.lit(0))).alias("matched"))
    )
    agg = per_visitor.groupBy("root_domain").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("matched").cast("bigint").alias("matched_visitors")
    )
    return agg.withColumn("coverage", F.col("matched_visitors").cast("double") / F.col("visitors").cast("double"))


# ---------------------------------------------------------------------------
# Sessions
# ---------------------------------------------------------------------------


def slot_publishers(enriched: DataFrame) -> DataFrame:
    """Per visitor, 30-minute slot of event time and pid: first and last time, rows.

    Two requests in one slot are less than 30 minutes apart, so a slot never
    holds a session break.  This one aggregation (combined map-side) bounds
    every visitor, a crawler included, to one row per slot and publisher
    before anything is ordered.
    """
    timed = enriched.where(visitor().isNotNull()).withColumn("_ms", event_millis(F.col("utc_time")))
    timed = timed.where(F.col("_ms").isNotNull())
    return timed.groupBy(
        "lex_id", F.floor(F.col("_ms") / F.lit(SESSION_GAP_MILLIS)).alias("slot"), "pid"
    ).agg(F.min("_ms").alias("first_ms"), F.max("_ms").alias("last_ms"), F.count(F.lit(1)).alias("requests"))


def number_sessions(slots: DataFrame) -> DataFrame:
    """Number each visitor's sessions over its slot rows (gap > 30 minutes)."""
    w = Window.partitionBy("lex_id").orderBy("slot")
    gap = F.col("first_ms") - F.lag("last_ms").over(w)
    starts = F.when(gap.isNull() | (gap > F.lit(SESSION_GAP_MILLIS)), F.lit(1)).otherwise(F.lit(0))
    flagged = slots.withColumn("_start", starts)
    return flagged.withColumn(
        "session_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    ).drop("_start")


def sessions_from_slots(slot_pids: DataFrame) -> DataFrame:
    """Sessions from (lex_id, slot, pid) rows: slots are numbered per visitor
    and the session's publishers counted through the slot's number."""
    slots = slot_pids.groupBy("lex_id", "slot").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("requests").alias("requests")
    )
    numbered = number_sessions(slots)
    with_pids = slot_pids.select("lex_id", "slot", "pid").join(
        numbered.select("lex_id", "slot", "session_no"), ["lex_id", "slot"]
    )
    pids = with_pids.groupBy("lex_id", "session_no").agg(F.count_distinct("pid").alias("pids"))
    sessions = numbered.groupBy("lex_id", "session_no").agg(
        F.min("first_ms").alias("start_ms"),
        F.max("last_ms").alias("end_ms"),
        F.sum("requests").cast("bigint").alias("requests"),
    )
    return sessions.join(pids, ["lex_id", "session_no"]).select(
        "lex_id", "session_no", "start_ms", "end_ms", "requests", "pids"
    )


def visitor_sessions(enriched: DataFrame) -> DataFrame:
    """Sessions per visitor: requests separated by more than 30 minutes split."""
    return sessions_from_slots(slot_publishers(enriched))


# ---------------------------------------------------------------------------
# Sketch-based views
# ---------------------------------------------------------------------------


def approx_distinct_visitors(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per hour and pid.

    The sketch merges map-side, so a busy publisher ships one small register
    array per task instead of its visitor list; the hash is fixed, so the
    estimate is reproducible.
    """
    return enriched.groupBy("qtime", "pid").agg(
        F.approx_count_distinct(visitor(), rsd).cast("double").alias("visitors_estimate")
    )


def approx_partner_count_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of partner id counts per pid.

    ``percentile_approx`` keeps a mergeable quantile summary with rank error
    about 1/accuracy and returns values that occur in the data.
    """
    q = F.percentile_approx("partner_uids_count", [0.5, 0.9, 0.99], accuracy)
    agg = enriched.groupBy("pid").agg(q.alias("_q")).where(F.col("_q").isNotNull())
    return agg.select(
        "pid",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_domains(enriched: DataFrame, share: float = 0.01, k: int = 50) -> DataFrame:
    """Heavy-hitter domains per day: every domain with at least ``share`` of the
    day's kept rows, at most ``k`` per day, with their request counts.

    Counts per (day, domain) are exact: they combine map-side into one row
    per domain and task, which is already smaller than any sketch would be.
    """
    counts = enriched.groupBy(day().alias("day"), "root_domain").agg(F.count(F.lit(1)).alias("estimated_requests"))
    # The day's total includes rows without a domain; one row per domain and day.
    totals = counts.groupBy(F.col("day").alias("_day")).agg(F.sum("estimated_requests").alias("_n"))
    with_total = counts.join(totals, F.col("day").eqNullSafe(F.col("_day")))
    heavy = with_total.where(
        F.col("root_domain").isNotNull() & (F.col("estimated_requests") >= F.col("_n") * F.lit(share))
    )
    ranked = top_k(heavy, ["day"], [F.col("estimated_requests").desc(), F.col("root_domain").asc()], k, "_r")
    return ranked.select("day", "root_domain", "estimated_requests")
