"""Native column expressions used across the library."""
from hourtally.functions.hours import (
    directory_hour_label,
    event_hour_label,
    event_millis,
    hour_label,
    path_hour_parts,
)
from hourtally.functions.text import (
    BROWSERS,
    ascii_trim,
    cookie_state,
    is_blank,
    lenient_int,
    normalize_browser,
)

__all__ = [
    "BROWSERS",
    "ascii_trim",
    "cookie_state",
    "directory_hour_label",
    "event_hour_label",
    "event_millis",
    "hour_label",
    "is_blank",
    "lenient_int",
    "normalize_browser",
    "path_hour_parts",
]
