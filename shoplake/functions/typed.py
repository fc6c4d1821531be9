"""Column expressions for reading the shop's raw text feed into typed values.

Every function here returns a ``Column`` built only from built-in Spark SQL
functions, so the expressions stay inside whole-stage code generation and never
call back into Python.

Reading rules:

* text is trimmed of spaces; null, the empty string and ``NA`` are missing;
* a number is an optional ``-``, digits, and optionally ``.`` and digits;
* a count is an optional ``-`` and digits only;
* a day-first date is day, month and a four-digit year, one or two digits for
  day and month, separated by ``/``, ``-`` or ``.``;
* a year-first date is a four-digit year, month and day separated by ``-`` or ``/``;
* anything else, or a date that does not exist in the calendar, is missing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value once trimmed.
MISSING_TOKENS = ("", "NA")

NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
COUNT_PATTERN = r"^-?[0-9]+\z"
DAY_FIRST_PATTERN = r"^([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})\z"
YEAR_FIRST_PATTERN = r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})\z"

# The parts of a fixed date format, such as dd/mm/yyyy.
FORMAT_PARTS = {"dd": "([0-9]{1,2})", "mm": "([0-9]{1,2})", "yyyy": "([0-9]{4})"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with null, blank and ``NA`` as null."""
    t = F.trim(_col(c))
    return F.when(~t.isin(*MISSING_TOKENS), t)


def parse_number(c: Column | str) -> Column:
    """A plain decimal number as DOUBLE; anything else is null."""
    t = clean_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_count(c: Column | str, type_name: str = "bigint") -> Column:
    """A whole number (optional minus, digits only); null if it does not fit ``type_name``."""
    t = clean_text(c)
    return F.when(t.rlike(COUNT_PATTERN), t.try_cast(type_name))


def fits_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """True when the cleaned text is a number with at most ``precision - scale``
    digits before the point and ``scale`` after it, so it casts without rounding."""
    whole = precision - scale
    frac = rf"(\.[0-9]{{1,{scale}}})?" if scale > 0 else ""
    return clean_text(c).rlike(rf"^-?[0-9]{{1,{whole}}}{frac}\z")


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """The cleaned text as DECIMAL(precision, scale) when it fits exactly, else null."""
    t = clean_text(c)
    return F.when(fits_decimal(t, precision, scale), t.try_cast(f"decimal({precision},{scale})"))


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    # A cast takes one or two digits for month and day, and turns impossible dates
    # such as 31 February into null instead of rolling them over.
    return F.concat_ws("-", year, month, day).try_cast("date")


def parse_day_first(c: Column | str) -> Column:
    """Day-first text such as ``05/01/2023``, ``5-1-2023`` or ``5.1.2023`` as DATE."""
    t = clean_text(c)
    parts = F.translate(t, "/.", "--")
    month = F.substring_index(F.substring_index(parts, "-", 2), "-", -1)
    date = _date_from_parts(F.substring(parts, -4, 4), month, F.substring_index(parts, "-", 1))
    return F.when(t.rlike(DAY_FIRST_PATTERN), date)


def parse_year_first(c: Column | str) -> Column:
    """Year-first text such as ``2023-01-05`` or ``2023/1/5`` as DATE."""
    t = clean_text(c)
    return F.when(t.rlike(YEAR_FIRST_PATTERN), F.translate(t, "/", "-").try_cast("date"))


def parse_date_format(c: Column | str, date_format: str) -> Column:
    """Text written in one fixed format of ``dd``, ``mm`` and ``yyyy``, such as ``dd/mm/yyyy``, as DATE.

    Day and month may have one digit. Other separators or another order give null.
    """
    t = clean_text(c)
    pieces = re.split("(dd|mm|yyyy)", date_format)
    pattern = "^" + "".join(FORMAT_PARTS.get(p) or re.escape(p) for p in pieces) + r"\z"
    order = [p for p in pieces if p in FORMAT_PARTS]
    year, month, day = (F.regexp_extract(t, pattern, order.index(part) + 1) for part in ("yyyy", "mm", "dd"))
    return F.when(t.rlike(pattern), _date_from_parts(year, month, day))


def quarter_label(d: Column | str) -> Column:
    """``Q1`` to ``Q4`` for a date; null for a null date."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)))


def year_quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Labels such as ``2023-Q1`` from a year and a quarter label."""
    return F.concat_ws("-", _col(year).cast("string"), _col(quarter))


def thousands_label(x: Column | str) -> Column:
    """A value in thousands, rounded half up, with digit grouping and a ``K`` suffix
    (1234000 gives ``1,234K``, 499 gives ``0K``)."""
    return F.concat(F.format_number(F.round(_col(x) / 1000, 0), 0), F.lit("K"))


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times price as DECIMAL(38,6), so sums are exact in whatever order rows are added.

    Numbers too long for an exact product are multiplied as doubles.
    """
    q, p = _col(quantity), _col(price)
    exact = q.try_cast("decimal(17,0)") * p.try_cast("decimal(20,6)")
    return F.coalesce(exact, (q.cast("double") * p.cast("double")).try_cast("decimal(38,6)"))


def strict_sum(c: Column | str) -> Column:
    """Aggregate: the sum, or null as soon as one input is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def present_sum(c: Column | str) -> Column:
    """Aggregate: the sum of present values, 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def first_failing(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is true, else null.

    ``checks`` is a list of ``(name, failed_condition)`` pairs in priority order.
    """
    if not checks:
        return F.lit(None).cast("string")
    expr = None
    for name, failed in reversed(checks):
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr
