"""Column expressions that type the text of meter and price workbooks.

Every function here takes and returns a ``Column`` built from Spark's own
functions, so parsing stays inside whole-stage code generation and is applied
to all rows at once.  Nothing raises on bad input: unreadable text becomes
NULL and the caller records an issue for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space, no-break and other Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# Text that starts and ends with a visible ASCII character has none to strip.  Matching
# costs a fraction of replacing, and most cells are such text.
_NO_EDGE_SPACE = r"\A[!-~](?:.*[!-~])?\z"

# A plain decimal number with an optional sign: "7", "-2.5", "7.", ".5".
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Digits that always fit an int, which needs no decimal arithmetic to read.
SHORT_INTEGER_PATTERN = r"\A\d{1,9}\z"

# Clock time H:mm or H:mm:ss.
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2})(:(\d{2}))?$"

# Accepted date texts: day first with the same separator twice (d.M.yyyy or
# d/M/yyyy) or year first (yyyy-M-d), optionally followed by a space and
# H:mm or H:mm:ss.  One pattern covers both so each text is matched once.
DATE_PATTERN = (
    r"^(?:(\d{1,2})([./])(\d{1,2})\2(\d{4})|(\d{4})-(\d{1,2})-(\d{1,2}))"
    r"(?: (\d{1,2}):\d{2}(?::\d{2})?)?$"
)
# Rewrites a matching text to "#yyyy-M-d|H" (H empty without a time).
_DATE_CANONICAL = "#$4$5-$3$6-$1$7|$8"

# Headings and keywords are compared after this folding: Turkish dotted and
# dotless capitals and the dotless small i all become a plain "i".
_FOLD_FROM = "İIı"
_FOLD_TO = "iii"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip white space at both ends, including no-break spaces and tabs."""
    c = col_of(c)
    return F.when(c.rlike(_NO_EDGE_SPACE), c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def fold_heading(c: Column | str) -> Column:
    """Trim, map the Turkish i variants to ``i`` and lower-case."""
    return F.lower(F.translate(trim_space(c), _FOLD_FROM, _FOLD_TO))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty once trimmed."""
    c = col_of(c)
    return c.isNull() | (trim_space(c) == "")


def decimal_comma(c: Column | str, precision: int = 18, scale: int = 6) -> Column:
    """Read ``9,66`` or ``9.66`` as a decimal; blank or unreadable text is NULL.

    Every comma becomes a point first, so ``1.234,567`` turns into
    ``1.234.567`` and is rejected rather than guessed at.
    """
    return decimal_comma_trimmed(trim_space(c), precision, scale)


def decimal_comma_trimmed(t: Column, precision: int = 18, scale: int = 6) -> Column:
    """``decimal_comma`` of text that is already trimmed."""
    text = F.replace(t, F.lit(","), F.lit("."))
    return F.when(
        text.rlike(NUMBER_PATTERN),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def bad_number(text: Column | str, value: Column) -> Column:
    """True when ``text`` holds something that did not read as a number."""
    return ~is_blank(text) & value.isNull()


def _canonical_date(t: Column) -> Column:
    return F.regexp_replace(t, DATE_PATTERN, _DATE_CANONICAL)


def date_key_trimmed(t: Column) -> Column:
    """``date_key`` of text that is already trimmed."""
    canon = _canonical_date(t)
    ymd = F.substring_index(F.substring(canon, 2, 64), "|", 1)
    return F.when(canon.startswith("#") & ~t.startswith("#"), ymd.try_cast("date"))


def date_time_hour_trimmed(t: Column) -> Column:
    """``date_time_hour`` of text that is already trimmed."""
    canon = _canonical_date(t)
    h = F.substring_index(canon, "|", -1)
    return F.when(canon.startswith("#") & ~t.startswith("#") & (h != ""), h.try_cast("int"))


def date_key(c: Column | str) -> Column:
    """Parse day-first (or ISO year-first) date text; the time part is dropped.

    Impossible dates such as ``31.02.2024`` and any other text give NULL.
    """
    return date_key_trimmed(trim_space(c))


def date_time_hour(c: Column | str) -> Column:
    """Hour of the time written after a date, NULL when there is none."""
    return date_time_hour_trimmed(trim_space(c))


def numeric_hour(c: Column | str) -> Column:
    """Integer part of a numeric hour text (``7.9`` gives 7), else NULL."""
    return numeric_hour_trimmed(trim_space(c))


def numeric_hour_trimmed(t: Column) -> Column:
    return F.when(t.rlike(SHORT_INTEGER_PATTERN), t.try_cast("int")).when(
        t.rlike(NUMBER_PATTERN),
        t.try_cast("decimal(38,10)").try_cast("int"),
    )


def clock_hour(c: Column | str) -> Column:
    """H of an ``H:mm`` or ``H:mm:ss`` text when H is 0 to 23, else NULL."""
    return clock_hour_trimmed(trim_space(c))


def clock_hour_trimmed(t: Column) -> Column:
    h = F.substring_index(t, ":", 1).try_cast("int")
    return F.when(t.rlike(CLOCK_PATTERN) & (h <= 23), h)


def hour_key(c: Column | str) -> Column:
    """Hour from hour text: number first, then clock time, else 0."""
    return F.coalesce(numeric_hour(c), clock_hour(c), F.lit(0))


def hour_defaulted(c: Column | str) -> Column:
    """True when ``hour_key`` fell back to 0."""
    return numeric_hour(c).isNull() & clock_hour(c).isNull()


def issue_list(**flags: Column) -> Column:
    """Sorted list of the names whose flag is true; empty when none is."""
    names = sorted(flags)
    return F.array_compact(
        F.array(*[F.when(flags[n], F.lit(n)) for n in names])
    ).cast("array<string>")
