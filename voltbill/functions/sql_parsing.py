"""The parsing rules of :mod:`voltbill.functions.parsing` as DuckDB SQL text.

Used only to state reference results in SQL for tests.  DuckDB's regular
expressions have no back-references, so the two day-first separators are
spelled out.  Each function returns an SQL expression over a column name.
"""

from __future__ import annotations

_TRIM = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"
_NUM = r"'^[+-]?(\d+(\.\d*)?|\.\d+)$'"
_TIME = r"(?: \d{1,2}:\d{2}(?::\d{2})?)?$"
_TIME_REQUIRED = r" \d{1,2}:\d{2}(?::\d{2})?$"


def trim_space(c: str) -> str:
    return f"regexp_replace({c}, {_TRIM}, '', 'g')"


def is_blank(c: str) -> str:
    return f"({c} IS NULL OR {trim_space(c)} = '')"


def decimal_comma(c: str, precision: int, scale: int) -> str:
    t = f"replace({trim_space(c)}, ',', '.')"
    return (f"(CASE WHEN regexp_matches({t}, {_NUM}) "
            f"THEN try_cast({t} AS DECIMAL({precision},{scale})) END)")


def _dmy(t: str, tail: str) -> str:
    return (f"(regexp_matches({t}, '^\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}{tail}') OR "
            f"regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}{tail}'))")


def _iso(t: str, tail: str) -> str:
    return f"regexp_matches({t}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}{tail}')"


def date_key(c: str) -> str:
    t = trim_space(c)
    dmy_date = (
        f"try_cast(regexp_extract({t}, '^\\d{{1,2}}[./]\\d{{1,2}}[./](\\d{{4}})', 1) || '-' || "
        f"lpad(regexp_extract({t}, '^\\d{{1,2}}[./](\\d{{1,2}})', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, '^(\\d{{1,2}})', 1), 2, '0') AS DATE)"
    )
    iso_date = (
        f"try_cast(regexp_extract({t}, '^(\\d{{4}})', 1) || '-' || "
        f"lpad(regexp_extract({t}, '^\\d{{4}}-(\\d{{1,2}})', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, '^\\d{{4}}-\\d{{1,2}}-(\\d{{1,2}})', 1), 2, '0') AS DATE)"
    )
    return (f"(CASE WHEN {_dmy(t, _TIME)} THEN {dmy_date} "
            f"WHEN {_iso(t, _TIME)} THEN {iso_date} END)")


def date_time_hour(c: str) -> str:
    t = trim_space(c)
    return (f"(CASE WHEN {_dmy(t, _TIME_REQUIRED)} OR {_iso(t, _TIME_REQUIRED)} "
            f"THEN CAST(regexp_extract({t}, ' (\\d{{1,2}}):\\d{{2}}(?::\\d{{2}})?$', 1) AS INTEGER) END)")


def numeric_hour(c: str) -> str:
    t = trim_space(c)
    return (f"(CASE WHEN regexp_matches({t}, {_NUM}) "
            f"THEN try_cast(trunc(try_cast({t} AS DECIMAL(38,10))) AS INTEGER) END)")


def clock_hour(c: str) -> str:
    t = trim_space(c)
    h = f"CAST(regexp_extract({t}, '^(\\d{{1,2}})', 1) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({t}, '^(\\d{{1,2}}):(\\d{{2}})(:(\\d{{2}}))?$') "
            f"AND {h} <= 23 THEN {h} END)")


def hour_key(c: str) -> str:
    return f"coalesce({numeric_hour(c)}, {clock_hour(c)}, 0)"


def hour_defaulted(c: str) -> str:
    return f"({numeric_hour(c)} IS NULL AND {clock_hour(c)} IS NULL)"


def issue_list(**flags: str) -> str:
    """Sorted list of the names whose SQL condition holds."""
    items = ", ".join(
        f"CASE WHEN coalesce({flags[n]}, false) THEN '{n}' END" for n in sorted(flags)
    )
    return f"CAST(list_filter([{items}], lambda x: x IS NOT NULL) AS VARCHAR[])"


def div_round_even(p: str, q: str) -> str:
    """Integer p / q rounded half to even, exactly (both HUGEINT expressions)."""
    a = f"abs(CAST({p} AS HUGEINT))"
    b = f"abs(CAST({q} AS HUGEINT))"
    n = f"({a} // {b})"
    r = f"({a} % {b})"
    up = f"(CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {n} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(sign(CAST({p} AS HUGEINT)) * sign(CAST({q} AS HUGEINT)) * ({n} + {up}))"


def mean_to_cents(x: str, x_scale: int) -> str:
    """Mean of a decimal column with ``x_scale`` places, half-even to 2 places."""
    units = f"sum(CAST({x} * {10 ** x_scale} AS HUGEINT))"
    q = f"({10 ** (x_scale - 2)} * count({x}))"
    return f"CAST({div_round_even(units, q)} / 100 AS DECIMAL(18,2))"


def fold_heading(c: str) -> str:
    return f"lower(translate({trim_space(c)}, 'İIı', 'iii'))"
