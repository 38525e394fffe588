"""Hour labels: from directory paths and from event times.

A report hour is written ``yyyy-MM-dd HH:00:00.0``.  Labels are built as text
from validated parts, so the session time zone never shifts them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MILLIS = 3_600_000
_LABEL_PARTS = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}\z"
# Last two path segments (trailing '/' ignored), each after its last '=',
# shaped as year-month-day and hour.
_FOLDER_HOUR = r"^(?:.*/)?(?:[^/]*=)?(\d{4}-\d{1,2}-\d{1,2})/(?:[^/]*=)?(\d{1,2})/*\z"


def path_hour_parts(path: Column) -> tuple[Column, Column]:
    """The last two segments of a path, each after its last '='.

    Trailing '/' are removed first.  Both parts are NULL when the path has
    fewer than two segments.
    """
    trimmed = F.regexp_replace(path, r"/+$", "")
    two_last = r"(?:^|/)([^/]*)/([^/]*)\z"
    has_two = trimmed.rlike(two_last)
    date_seg = F.when(has_two, F.regexp_extract(trimmed, two_last, 1))
    hour_seg = F.when(has_two, F.regexp_extract(trimmed, two_last, 2))
    return F.substring_index(date_seg, "=", -1), F.substring_index(hour_seg, "=", -1)


def hour_label(date_part: Column, hour_part: Column) -> Column:
    """'yyyy-MM-dd HH:00:00.0' for a real calendar date and an hour 0-23.

    The date is year-month-day with a four-digit year and one- or two-digit
    month and day; the hour has one or two digits.  Otherwise NULL.  The date
    is checked by a strict date parse (no 30 February), and the label is
    printed from the parsed date, so it is zero-padded and zone-free.
    """
    shaped = F.concat(date_part, F.lit(" "), hour_part).rlike(_LABEL_PARTS)
    day = F.try_to_date(date_part, "yyyy-M-d")
    valid = shaped & day.isNotNull() & (hour_part.try_cast("int") <= F.lit(23))
    return F.when(
        valid,
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.lpad(hour_part, 2, "0"), F.lit(":00:00.0")),
    )


def directory_hour_label(path: Column) -> Column:
    """The report hour a landing directory names, or NULL.

    Equal to ``hour_label(*path_hour_parts(path))``, written as one regular
    expression over the path so that a per-line label stays a small,
    code-generated expression: the last two segments must read, after any
    'name=' prefix, as a date and an hour of the accepted shapes.
    """
    date_part = F.regexp_extract(path, _FOLDER_HOUR, 1)
    hour_part = F.regexp_extract(path, _FOLDER_HOUR, 2)
    day = F.try_to_date(date_part, "yyyy-M-d")
    hour = hour_part.try_cast("int")
    return F.when(
        day.isNotNull() & (hour <= F.lit(23)),
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.lpad(hour_part, 2, "0"), F.lit(":00:00.0")),
    )


def event_millis(utc_time: Column) -> Column:
    """Epoch milliseconds when the text is exactly 13 ASCII digits, else NULL."""
    return F.when(utc_time.rlike(r"^[0-9]{13}\z"), utc_time.try_cast("bigint"))


def event_hour_label(millis: Column) -> Column:
    """The UTC hour of epoch milliseconds as 'yyyy-MM-dd HH:00:00.0'.

    Built from whole days and hours with date arithmetic, never through a
    zoned timestamp, so the result does not depend on the session zone.
    """
    hours = F.floor(millis / F.lit(HOUR_MILLIS))
    days = F.floor(hours / F.lit(24))
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    hour = F.lpad((hours - days * F.lit(24)).cast("string"), 2, "0")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hour, F.lit(":00:00.0"))


def label_hours(qtime: Column) -> Column:
    """Whole hours since the epoch for a valid label, for hour arithmetic."""
    day = F.try_to_date(F.substring(qtime, 1, 10), "yyyy-MM-dd")
    hour = F.substring(qtime, 12, 2).try_cast("bigint")
    return F.date_diff(day, F.lit("1970-01-01").cast("date")).cast("bigint") * F.lit(24) + hour


def hours_label(hours: Column) -> Column:
    """Inverse of :func:`label_hours`."""
    return event_hour_label(hours * F.lit(HOUR_MILLIS))
