"""Per-request derived columns of the report."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.functions.text import cookie_state, is_blank, lenient_int, normalize_browser
from hourtally.operators.filters import kept_condition
from hourtally.schema import ENRICHED_COLUMNS

BrowserFn = Callable[[Column], Column]


def folder_hour_label() -> Column:
    """qtime of a typed request row: its folder date and hour."""
    return F.concat(F.col("date_utc"), F.lit(" "), F.col("hour_utc"), F.lit(":00:00.0"))


def enrich(
    requests: DataFrame, qtime: Column, browser_fn: BrowserFn | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Derive the report's per-request columns from the 18 request fields.

    ``partner_uids_count`` is 0 for a missing raw value, else the lenient
    integer; ``response_count`` is NULL when the reason is blank and the
    count unreadable, 1 when blank and positive, else 0;
    ``req_filter_reasons_count`` is 1 for a blank reason.  ``browser_fn``
    replaces the built-in browser normalisation; it may be any Column
    expression, including a ``pandas_udf``.  ``carry`` columns are kept
    in front of the enriched ones.
    """
    browser_fn = browser_fn or normalize_browser
    raw_count = F.col("partner_uids_count")
    count = lenient_int(raw_count)
    blank_reason = is_blank(F.col("req_filter_reasons"))
    derived = {
        "partner_uids_count": F.when(raw_count.isNull(), F.lit(0)).otherwise(count),
        "response_count": F.when(blank_reason & count.isNull(), F.lit(None).cast("int"))
        .when(blank_reason & (count > 0), F.lit(1))
        .otherwise(F.lit(0)),
        "req_filter_reasons_count": blank_reason.cast("int"),
        "device": F.col("device_type"),
        "browser": browser_fn(F.col("browser")),
        "cookie_state": cookie_state(F.col("has_cookie")),
        "qtime": qtime,
    }
    return requests.select(*carry, *[derived.get(c, F.col(c)).alias(c) for c in ENRICHED_COLUMNS])


def enriched_requests(log: DataFrame, browser_fn: BrowserFn | None = None) -> DataFrame:
    """Kept rows of the typed request table, enriched, qtime from the folder."""
    return enrich(log.where(kept_condition()), folder_hour_label(), browser_fn)
