"""Views over whole visitor histories: profiles, shared audiences, opt-outs, crawlers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.functions.hours import event_millis
from hourtally.operators.analytics import visitor
from hourtally.operators.enrich import enriched_requests
from hourtally.operators.report import hourly_report

PROFILE_COLUMNS = ["ip_address", "country", "region", "device", "browser"]
# Join partitions over which rows without a visitor are spread.
NO_VISITOR_SALTS = 1024


def visitor_profiles(enriched: DataFrame) -> DataFrame:
    """One current profile per visitor, for partner matching.

    Address, place, device and browser all come from the visitor's latest
    request; among several at that time, from the greatest in column order.
    Requests without a usable event time are left out.
    """
    timed = enriched.withColumn("_ms", event_millis(F.col("utc_time"))).where(visitor().isNotNull() & F.col("_ms").isNotNull())
    profiles = timed.groupBy("lex_id").agg(
        F.min("_ms").alias("first_ms"),
        F.max("_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("requests"),
        F.max("partner_uids_count").alias("max_partner_uids"),
        F.max(F.struct("_ms", *PROFILE_COLUMNS)).alias("_latest"),
    )
    return profiles.select(
        "lex_id", "first_ms", "last_ms", "requests", "max_partner_uids", *[F.col(f"_latest.{c}").alias(c) for c in PROFILE_COLUMNS]
    )


def publisher_audience_overlap(enriched: DataFrame) -> DataFrame:
    """Shared visitors of every two publishers, and their share of both audiences.

    Visitors are first counted by the set of publishers they visit, so pairs
    are formed once for each distinct set and not once for each visitor.
    """
    seen = enriched.where(visitor().isNotNull()).groupBy("lex_id").agg(F.sort_array(F.collect_set("pid")).alias("pids"))
    sets = seen.groupBy("pids").agg(F.count(F.lit(1)).alias("n"))
    audiences = sets.select(F.explode("pids").alias("pid"), "n").groupBy("pid").agg(F.sum("n").alias("visitors"))
    firsts = sets.select("pids", "n", F.posexplode("pids").alias("i", "pid_a"))
    pairs = firsts.select("pid_a", F.explode(F.slice("pids", F.col("i") + 2, F.size("pids"))).alias("pid_b"), "n")
    shared = pairs.groupBy("pid_a", "pid_b").agg(F.sum("n").alias("shared_visitors"))
    sized = shared.join(audiences.toDF("pid_a", "visitors_a"), "pid_a").join(audiences.toDF("pid_b", "visitors_b"), "pid_b")
    either = F.col("visitors_a") + F.col("visitors_b") - F.col("shared_visitors")
    return sized.select(
        "pid_a", "pid_b", "visitors_a", "visitors_b", "shared_visitors", (F.col("shared_visitors") / either).alias("overlap")
    )


def opted_out() -> Column:
    """Whether a row's consent code opts out of data sale (its third character)."""
    return F.coalesce(F.substring("us_privacy", 3, 1).isin("Y", "y"), F.lit(False))


def purge_opted_out(log: DataFrame) -> DataFrame:
    """The request table with visitor token and address emptied for everyone who opted out.

    One opt-out covers all rows of its visitor.  NULL values stay NULL, and
    all other values and rows are kept.
    """
    gone = log.where(opted_out() & visitor().isNotNull()).select(F.col("lex_id").alias("_gone")).distinct()
    # Rows without a visitor match nothing; the salt keeps them out of a single join task.
    spread = F.pmod(F.xxhash64("utc_time", "ip_address", "root_domain"), F.lit(NO_VISITOR_SALTS)) + 1
    salted = log.withColumn("_salt", F.when(visitor().isNotNull(), F.lit(0).cast("bigint")).otherwise(spread))
    gone = gone.withColumn("_gone_salt", F.lit(0).cast("bigint"))
    joined = salted.join(gone, (F.col("lex_id") == F.col("_gone")) & (F.col("_salt") == F.col("_gone_salt")), "left")
    purge = F.col("_gone").isNotNull() | opted_out()
    emptied = {c: F.when(purge & F.col(c).isNotNull(), F.lit("")).otherwise(F.col(c)) for c in ("lex_id", "ip_address")}
    return joined.select(*[emptied.get(c, F.col(c)).alias(c) for c in log.columns])


def bouncing_crawlers(log: DataFrame, min_rows: int = 20, min_bounce_share: float = 0.5) -> DataFrame:
    """Visitors with at least ``min_rows`` requests of which a large share bounced."""
    bounced = F.coalesce((F.col("req_filter_reasons") == "BOUNCE").cast("int"), F.lit(0))
    seen = log.where(visitor().isNotNull()).groupBy("lex_id").agg(F.count(F.lit(1)).alias("n"), F.sum(bounced).alias("bounced"))
    return seen.where((F.col("n") >= min_rows) & (F.col("bounced") / F.col("n") >= min_bounce_share)).select("lex_id")


def report_excluding_crawlers(log: DataFrame, min_rows: int = 20, min_bounce_share: float = 0.5) -> DataFrame:
    """The hourly report without the requests of :func:`bouncing_crawlers`."""
    crawlers = bouncing_crawlers(log, min_rows, min_bounce_share)
    return hourly_report(enriched_requests(log).join(crawlers, "lex_id", "left_anti"))
