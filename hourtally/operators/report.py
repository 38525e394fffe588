"""The two aggregation levels of the hourly report.

Level one groups kept requests per visitor within each hour and dimension
combination; level two regroups without the visitor and adds up the visitor
totals.  ``uniq_partner_ids`` is the sum over visitors of each visitor's
largest partner id count, so it needs both levels and cannot be merged into
one aggregation.

Both levels are algebraic (count, sum, max), so Spark runs each as a partial
aggregation before its shuffle and a final one after.  Keeping ``lex_id`` in
the first shuffle key spreads a busy dimension combination over many tasks;
the partial aggregation collapses a hot visitor before anything moves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.schema import DIMENSIONS, MEASURES, VISITOR_KEYS


def visitor_totals(enriched: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Totals per visitor and dimension combination (NULL keys group together).

    ``total_requests`` counts rows with a non-NULL ``utc_time``; the other
    sums and the maximum skip NULLs and are NULL when every value is NULL.
    ``extra_keys`` are grouped on ahead of the report's own keys.
    """
    keys = [*extra_keys, *VISITOR_KEYS]
    return enriched.groupBy(*keys).agg(
        F.count("utc_time").alias("total_requests"),
        F.sum("req_filter_reasons_count").alias("total_eligible_requests"),
        F.sum("response_count").alias("total_responses"),
        F.max("partner_uids_count").alias("uniq_partner_ids"),
        F.sum("partner_uids_count").alias("total_partner_uids_count"),
    )


def combined_visitor_totals(totals: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per visitor and dimension combination from the visitor totals of several parts of a log.

    Counts and sums add up; the largest partner id count is the largest of the parts.
    """
    return totals.groupBy(*extra_keys, *VISITOR_KEYS).agg(
        *[(F.max(m) if m == "uniq_partner_ids" else F.sum(m)).alias(m) for m in MEASURES]
    )


def dimension_totals(visitors: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Regroup visitor totals without the visitor; every measure is summed."""
    keys = [*extra_keys, *DIMENSIONS]
    return visitors.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES]).select(
        *keys, *MEASURES
    )


def hourly_report(enriched: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The hourly report: nine dimensions and five measures."""
    return dimension_totals(visitor_totals(enriched, extra_keys), extra_keys)
