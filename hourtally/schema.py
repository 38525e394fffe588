"""Column lists and schemas of the request model and the hourly report."""

from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 18 positional fields of a request CSV line, in file order.
REQUEST_FIELDS = [
    "utc_time",
    "pid",
    "root_domain",
    "lex_id",
    "ip_address",
    "us_privacy",
    "dnt",
    "partner_uids_count",
    "req_filter_reasons",
    "country",
    "region",
    "device_type",
    "browser",
    "browser_version",
    "has_cookie",
    "source",
    "host_name",
    "data_center",
]

# The typed request table: the 18 fields plus where the line landed.
LOG_COLUMNS = REQUEST_FIELDS + ["date_utc", "hour_utc", "file_name"]

REQUEST_SCHEMA = StructType([StructField(c, StringType()) for c in REQUEST_FIELDS])

# Per-request columns after filtering and enrichment.
ENRICHED_COLUMNS = [
    "utc_time",
    "pid",
    "root_domain",
    "lex_id",
    "ip_address",
    "us_privacy",
    "dnt",
    "partner_uids_count",
    "response_count",
    "req_filter_reasons",
    "req_filter_reasons_count",
    "country",
    "region",
    "device",
    "browser",
    "browser_version",
    "cookie_state",
    "source",
    "qtime",
]

# The report's grouping keys, in output order, without and with the visitor.
DIMENSIONS = [
    "qtime",
    "pid",
    "root_domain",
    "country",
    "device",
    "browser",
    "cookie_state",
    "source",
    "req_filter_reasons",
]
VISITOR_KEYS = DIMENSIONS[:3] + ["lex_id"] + DIMENSIONS[3:]

MEASURES = [
    "total_requests",
    "total_eligible_requests",
    "total_responses",
    "uniq_partner_ids",
    "total_partner_uids_count",
]

REPORT_COLUMNS = DIMENSIONS + MEASURES

REPORT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in DIMENSIONS]
    + [StructField(m, LongType()) for m in MEASURES]
)

# Hive-style folder columns of a report written per hour.
HOUR_FOLDER_COLUMNS = ["dateUTC", "hourUTC"]

REPORT_FOLDER_SCHEMA = StructType(
    REPORT_SCHEMA.fields + [StructField(c, StringType()) for c in HOUR_FOLDER_COLUMNS]
)

SORT_RECORD_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)
