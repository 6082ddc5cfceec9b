"""Column expressions.

Spark 4 runs with ANSI semantics, where a zero divisor raises. Every ratio
here therefore goes through ``try_divide`` and an explicit guard, so the
result does not depend on session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """num / den as a double, 0.0 when den is 0; nulls propagate."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))


def ratio_or_null(num, den) -> Column:
    """num / den as a double, null unless den is positive."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d > 0, F.try_divide(n, d))


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def nonneg(c) -> Column:
    """Clip at zero."""
    return F.greatest(_col(c), F.lit(0))


def gid_date(gid="gid") -> Column:
    """Game date from a game id: characters 4-11 read as yyyyMMdd; an
    impossible or malformed date gives null."""
    part = F.substring(_col(gid), 4, 8)
    return F.when(part.rlike(r"^[0-9]{8}$"), F.try_to_date(part, "yyyyMMdd"))


def full_name(first="nameFirst", last="nameLast") -> Column:
    """Trimmed first and last name joined by one space; null parts skipped."""
    return F.concat_ws(" ", F.trim(_col(first)), F.trim(_col(last)))


def plain_number(text) -> Column:
    """Text read as a double when, trimmed of white space, it is a plain
    decimal number (optional sign, digits, optional fraction); else null."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, t.try_cast("double"))
