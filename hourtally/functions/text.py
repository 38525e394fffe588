"""Blankness, lenient numbers, cookie state and browser names.

All functions map ``Column -> Column`` and stay inside whole-stage code
generation: no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the report treats as surrounding blanks.
ASCII_BLANKS = "".join(chr(code) for code in range(0x21))

# Browser names the report keeps, in their output spelling; others are 'Other'.
BROWSERS = ["Chrome", "Safari", "Firefox", "Edge", "Opera", "IE"]
OTHER_BROWSER = "Other"

_SMALL_DIGITS = r"^[0-9]{1,9}\z"
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
_SCIENTIFIC_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+\z"
_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def ascii_trim(c: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (not U+00A0)."""
    return F.btrim(c, F.lit(ASCII_BLANKS))


def is_blank(c: Column) -> Column:
    """True for NULL or for text that is empty after :func:`ascii_trim`.

    Written as an anchored pattern over U+0000 to U+0020, which code-generates
    to a plain scan and is several times cheaper than trimming.
    """
    return c.isNull() | c.rlike(r"^[\x00-\x20]*\z")


def lenient_int(c: Column) -> Column:
    """Read text as a decimal number truncated toward zero, as a 32-bit int.

    Surrounding blanks are ignored; a sign, a fraction and an exponent are
    allowed.  Anything else ('', 'abc', 'NaN') or a value outside 32 bits is
    NULL.  Plain decimals are truncated on their digits, so no rounding of a
    long fraction can carry into the integer part.  Up to nine bare digits,
    the common case, are cast directly.
    """
    t = ascii_trim(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?0*(\d*)", 1)
    whole = (
        F.when(F.length(digits) == 0, F.lit(0).cast("bigint"))
        .when(F.length(digits) <= 10, F.concat(sign, digits).try_cast("bigint"))
    )
    plain = F.when(whole.between(_INT_MIN, _INT_MAX), whole.try_cast("int"))
    as_double = t.try_cast("double")
    scientific = F.when(
        (as_double > F.lit(_INT_MIN - 1.0)) & (as_double < F.lit(_INT_MAX + 1.0)),
        as_double.try_cast("int"),
    )
    return (
        F.when(c.rlike(_SMALL_DIGITS), c.try_cast("int"))
        .when(t.rlike(_PLAIN_NUMBER), plain)
        .when(t.rlike(_SCIENTIFIC_NUMBER), scientific)
    )


def cookie_state(has_cookie: Column) -> Column:
    """'U' when blank, 'C' for true, 'CL' for false (any case), else NULL."""
    lowered = F.lower(has_cookie)
    return (
        F.when(is_blank(has_cookie), F.lit("U"))
        .when(lowered == F.lit("true"), F.lit("C"))
        .when(lowered == F.lit("false"), F.lit("CL"))
    )


def normalize_browser(raw: Column) -> Column:
    """Map a raw browser value to one of :data:`BROWSERS` or 'Other'.

    The value is trimmed of U+0000 to U+0020 and compared ignoring case;
    NULL and anything unmatched become 'Other'.
    """
    key = F.lower(ascii_trim(raw))
    out = None
    for name in BROWSERS:
        cond = key == F.lit(name.lower())
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(OTHER_BROWSER))
