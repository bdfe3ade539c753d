"""Column expressions that turn landed text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional decimal point
# (or a point followed by digits), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The first two fields of a CSV line, split at a comma outside double quotes. A quote that
# is never closed is ordinary text. Nothing here backtracks, so lines may be of any length.
_FIELD = r'((?:[^",]++|"[^"]*+"|")*+)'
FIRST_FIELDS = f"^{_FIELD}(?:,{_FIELD})?"

# Four-digit year, two-digit month and day, nothing before or after.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# yyyy-MM month text, nothing before or after.
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_final_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    c = _col(line)
    return F.when(c.endswith(F.lit("\r")), F.left(c, F.length(c) - 1)).otherwise(c)


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, if the field has them."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def first_fields(line: str | Column) -> tuple[Column, Column]:
    """Fields 1 and 2 of a CSV line, without enclosing quotes; a missing field 2 is NULL.

    Only lines that hold a quote pay for the quote-aware pattern.
    """
    c = _col(line)
    plain = F.split(c, ",", 3)
    first = F.regexp_extract(c, FIRST_FIELDS, 1)
    second = F.when(F.length(c) > F.length(first), F.regexp_extract(c, FIRST_FIELDS, 2))
    quoted = c.contains('"')
    return (
        F.when(quoted, unquote(first)).otherwise(F.get(plain, F.lit(0))),
        F.when(quoted, unquote(second)).otherwise(F.get(plain, F.lit(1))),
    )


# White space trimmed from values: space, tab, line feed, form feed, carriage return.
WHITE_SPACE = " \t\n\f\r"


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def decimal_or_null(trimmed: Column) -> Column:
    """A trimmed text as a double when it is a decimal number, else NULL.

    The regex guard keeps out what a plain cast would accept but a feed must not:
    ``NaN``, ``Infinity``, Java suffixes like ``1d``.
    """
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def finite_or_null(v: Column) -> Column:
    """The double when finite; NULL for NaN and for exponents that overflow."""
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def finite_number(text: str | Column) -> Column:
    """Text read as a double when, trimmed, it is a finite decimal number; else NULL.

    A single expression for row-local use; ``keelson.plans.rates.parse_lines``
    computes the same in staged projections so each regex runs once per row.
    """
    return finite_or_null(decimal_or_null(trim_space(text)))


def strict_date(text: str | Column) -> Column:
    """Text read as a date only when it is exactly yyyy-MM-dd naming a real day.

    A plain cast reads such text several times faster than a parser with a format.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def digits_int(text: Column) -> Column:
    """An all-digit text as an integer, else NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def period_year(period: str | Column) -> Column:
    """Characters 1-4 of a yyyy-MM period as an integer (NULL when not digits)."""
    return digits_int(F.substring(_col(period), 1, 4))


def period_month(period: str | Column) -> Column:
    """Characters 6-7 of a yyyy-MM period as an integer (so '2019-1' gives 1)."""
    return digits_int(F.substring(_col(period), 6, 2))


def period_first_day(period: str | Column) -> Column:
    """First day of the month when the period is exactly yyyy-MM naming a real month."""
    p = _col(period)
    return F.when(p.rlike(MONTH_PATTERN), F.try_to_date(F.concat(p, F.lit("-01")), "yyyy-MM-dd"))


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month)


def utc_iso(ts) -> str:
    """A datetime as UTC ISO text with microseconds: yyyy-MM-ddTHH:mm:ss.ffffff."""
    from datetime import timezone

    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f")
