"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space, as Java regular expressions name it.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def normalise_email(c: str | Column) -> Column:
    """E-mail key used to match people: trimmed and lower-cased."""
    return F.lower(strip_space(c))


def format_address(number: str | Column, name: str | Column) -> Column:
    """Street number, one space, street name; NULL when either part is."""
    return F.concat(col(number), F.lit(" "), col(name))


def birth_date_from_text(c: str | Column) -> Column:
    """Calendar date written in the first ten characters as yyyy-MM-dd.

    Only the date text is read, so no session or machine time zone can shift
    the day; text that is not a valid date gives NULL.
    """
    return F.try_to_date(F.substring(col(c), 1, 10), "yyyy-MM-dd")


def birth_month(c: str | Column) -> Column:
    """Two-character month '01'..'12' of a date; NULL for a NULL date."""
    return F.date_format(col(c), "MM")


def same_label(a: str | Column, b: str | Column) -> Column:
    """Labels equal when lower-cased (case never matters; spaces do)."""
    return F.lower(col(a)) == F.lower(col(b))


def round_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero.

    Computed on the exact integer ratio, so 1407/40 gives 35.18 however the
    quotient would round as a double.  NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    whole = F.floor((F.abs(n) * (2 * scale) + d) / (d * 2))
    value = (F.signum(n) * whole).cast("double") / scale
    return F.when(d != 0, value)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))
