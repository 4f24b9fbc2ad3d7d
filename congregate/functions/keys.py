"""Match keys, surrogate keys and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from congregate.functions.cells import trim_all


def normalise(c: Column | str) -> Column:
    """Match key of a name or email: trimmed of Unicode whitespace, lower-cased; NULL stays NULL."""
    return F.lower(trim_all(c))


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``; any NULL part gives NULL.

    Dates should be passed already formatted as ``yyyy-MM-dd``.
    """
    joined = parts[0]
    for p in parts[1:]:
        joined = F.concat(joined, F.lit("|"), p)
    return F.md5(joined)


def iso_date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(d, "week")


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("bigint")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("bigint")


def digits_key(c: Column) -> Column:
    """Phone key: digits only, a leading 1 dropped from 11 digits; NULL when fewer than 7 digits."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    d = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return F.when(F.length(d) >= 7, d)
