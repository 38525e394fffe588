"""The report's first filter and its complement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.text import is_blank

BOUNCE = "BOUNCE"


def kept_condition(reason=None, pid=None):
    """Keep a request when its reason is present and not exactly 'BOUNCE'
    (case-sensitive, whole value) and its pid is not blank."""
    reason = F.col("req_filter_reasons") if reason is None else reason
    pid = F.col("pid") if pid is None else pid
    return reason.isNotNull() & (reason != F.lit(BOUNCE)) & ~is_blank(pid)


def not_bounced(requests: DataFrame) -> DataFrame:
    """Rows whose reason is present and not exactly 'BOUNCE' (first half of the filter)."""
    reason = F.col("req_filter_reasons")
    return requests.where(reason.isNotNull() & (reason != F.lit(BOUNCE)))


def with_publisher(requests: DataFrame) -> DataFrame:
    """Rows whose pid is not blank (second half of the filter)."""
    return requests.where(~is_blank(F.col("pid")))


def kept_requests(requests: DataFrame) -> DataFrame:
    """Rows that pass the report's filter, all columns unchanged.

    ``IsNotNull`` and ``!= 'BOUNCE'`` reach a Parquet scan as pushed filters.
    """
    return requests.where(kept_condition())


def reject_reason() -> F.Column:
    """Why the filter drops a row; NULL for a kept row.  First rule wins."""
    reason = F.col("req_filter_reasons")
    return (
        F.when(reason.isNull(), F.lit("null_reason"))
        .when(reason == F.lit(BOUNCE), F.lit("bounce"))
        .when(is_blank(F.col("pid")), F.lit("blank_pid"))
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Rows the filter drops, with ``reject_reason``: the exact complement of
    :func:`kept_requests`."""
    tagged = requests.withColumn("reject_reason", reject_reason())
    return tagged.where(F.col("reject_reason").isNotNull())
