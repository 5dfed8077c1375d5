"""Column expressions that clean raw export text.

Every helper returns a ``Column`` built from Spark's own functions, so cleaning runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Texts the export uses for "no value" in name, phone, email and tax-id fields.
MISSING_TEXT = ("", "N/A")
# Texts the export uses for "no date".
MISSING_DATE = ("", "0000-00-00")
# Party size the export uses for "not recorded".
PARTY_SIZE_UNKNOWN = 99

# Meal labels and their codes; an unknown label is a take-out.
MEAL_CODES = {"Breakfast": 1, "Lunch": 2, "Dinner": 3, "Take-Out": 4}
MEAL_DEFAULT = 4
# Payment-method labels and their codes; an unknown label is cash.
PAYMENT_CODES = {"Mobile Payment": 1, "Cash": 2, "Credit Card": 3}
PAYMENT_DEFAULT = 2
# The four party-gender categories.
GENDER_DOMAIN = ("all_male", "all_female", "mixed", "unknown")

# Edge white space stripped before names are compared: space, tab and line breaks.
_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: ColumnOrName, tokens: Iterable[str] = MISSING_TEXT) -> Column:
    """Null when the text is null or exactly one of ``tokens`` (no trimming, case counts)."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_blank(c: ColumnOrName) -> Column:
    """True for a null or empty text."""
    c = _col(c)
    return c.isNull() | (c == "")


def strip_edges(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def normalized_name(c: ColumnOrName) -> Column:
    """Lower-cased, edge-stripped name used for exact name matching."""
    return F.lower(strip_edges(c))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_leading_date(c: ColumnOrName) -> Column:
    """Read the date at the start of a text the way the export writes dates.

    With slashes the text is month/day/year, failing that day/month/year; with dashes it
    is year-month-day.  Years have four digits, trailing text (such as a time) is
    ignored, and impossible dates, ``0000-00-00`` and empty texts give null.
    """
    c = _col(c)
    slash = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    dash = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    a = F.regexp_extract(c, slash, 1)
    b = F.regexp_extract(c, slash, 2)
    y = F.regexp_extract(c, slash, 3)
    month_first = _ymd(y, a, b)
    day_first = _ymd(y, b, a)
    iso = _ymd(F.regexp_extract(c, dash, 1), F.regexp_extract(c, dash, 2), F.regexp_extract(c, dash, 3))
    return (
        F.when(c.rlike(slash), F.coalesce(month_first, day_first))
        .when(c.rlike(dash), iso)
    )


def to_cents(c: ColumnOrName, precision: int = 10) -> Column:
    """A numeric text rounded half-up to cents, as ``decimal(precision, 2)``; unreadable gives null."""
    exact = _col(c).try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast(f"decimal({precision},2)")


def exact_number(c: ColumnOrName) -> Column:
    """A numeric text as an exact decimal; unreadable gives null."""
    return _col(c).try_cast("decimal(38,18)")


def truncated_int(c: ColumnOrName) -> Column:
    """A numeric text truncated toward zero to an int; unreadable gives null."""
    return _col(c).try_cast("decimal(38,18)").try_cast("int")


def wait_minutes(c: ColumnOrName) -> Column:
    """Wait time in minutes: missing or negative gives 0."""
    w = truncated_int(c)
    return F.when(w.isNull() | (w < 0), F.lit(0)).otherwise(w)


def party_size(c: ColumnOrName) -> Column:
    """Party size: the 'not recorded' value 99 or a missing size gives 1; others are kept."""
    n = truncated_int(c)
    return F.when(n.isNull() | (n == PARTY_SIZE_UNKNOWN), F.lit(1)).otherwise(n)


def party_gender(c: ColumnOrName) -> Column:
    """Party gender from one letter per guest; only lower-case ``m`` and ``f`` count."""
    c = _col(c)
    has_m = F.coalesce(c.contains("m"), F.lit(False))
    has_f = F.coalesce(c.contains("f"), F.lit(False))
    return (
        F.when(has_m & has_f, F.lit("mixed"))
        .when(has_m, F.lit("all_male"))
        .when(has_f, F.lit("all_female"))
        .otherwise(F.lit("unknown"))
    )


def truthy_flag(c: ColumnOrName) -> Column:
    """True when the trimmed text is 'true' in any case or '1'; anything else is false."""
    t = F.lower(F.trim(_col(c)))
    return F.coalesce(t.isin("true", "1"), F.lit(False))


def yes_flag(c: ColumnOrName) -> Column:
    """True when the lower-cased text is 'yes'; anything else, null included, is false."""
    return F.coalesce(F.lower(_col(c)) == "yes", F.lit(False))


def encode_label(c: ColumnOrName, codes: dict[str, int], default: int) -> Column:
    """Map a label to its code, case-sensitively; unknown or missing labels get ``default``."""
    c = _col(c)
    expr = None
    for label, code in codes.items():
        expr = (F.when(c == label, F.lit(code)) if expr is None else expr.when(c == label, F.lit(code)))
    return expr.otherwise(F.lit(default)).cast("int")


def null_if_empty(c: ColumnOrName) -> Column:
    """Null when the text is empty."""
    c = _col(c)
    return F.when(c != "", c)
