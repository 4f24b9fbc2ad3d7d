"""Lenient typing of spreadsheet cells, as native Spark column expressions.

Workbook cells arrive exactly as typed: padded, blank, and with dates and times
in several shapes depending on how a cell happens to be formatted.  These
helpers turn one text column into a typed column.  The first shape that matches
decides; if that shape then fails to parse the result is NULL and later shapes
are not tried.  Nothing here raises on bad input.

All helpers are pure ``Column -> Column`` functions built from built-ins, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Los_Angeles"

# Spreadsheet serial numbers count days from this date.
SERIAL_EPOCH = "1899-12-30"
# Seconds from the Unix epoch to the serial epoch, and the last serial day that
# is still a valid date (9999-12-31).
_SERIAL_EPOCH_SECONDS = -2209161600
_MAX_SERIAL_DAY = 2958465

# Every character with the Unicode property White_Space.
WHITESPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}"
_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}"
_US_SHORT_DATE = r"^\d{1,2}/\d{1,2}/\d{2}"
_SERIAL = r"^\d+(\.\d+)?$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (tabs and no-break spaces included).

    Only the ends of a cell are looked at; a pattern would be tried at every character of every cell.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def text(c: Column | str) -> Column:
    """Trimmed text; an empty cell is NULL."""
    return F.nullif(trim_all(c), F.lit(""))


def lower_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text, for enumerations typed in any case."""
    return F.lower(text(c))


def is_blank(c: Column | str) -> Column:
    return text(c).isNull()


def _number(t: Column) -> Column:
    """A trimmed cell read as a double when it is written as a plain number."""
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def integer(c: Column | str, trimmed: bool = False) -> Column:
    """The cell as a number, floored: ``35.0`` is 35, ``-1.5`` is -2, anything else NULL."""
    d = _number(_col(c) if trimmed else text(c))
    return F.when(F.abs(d) < 9.0e18, F.floor(d).cast("bigint"))


def flag(c: Column | str, trimmed: bool = False) -> Column:
    """True exactly when the cell reads as the integer 1 (``1``, ``1.0``); never NULL."""
    return F.coalesce(integer(c, trimmed) == F.lit(1), F.lit(False))


def _expand_short_year(t: Column) -> Column:
    """``M/d/yy`` to ``M/d/yyyy``: years 69-99 are 19yy, the rest 20yy."""
    md = F.regexp_extract(t, r"^(\d{1,2}/\d{1,2}/)(\d{2})", 1)
    yy = F.regexp_extract(t, r"^(\d{1,2}/\d{1,2}/)(\d{2})", 2)
    century = F.when(yy.cast("int") >= 69, F.lit("19")).otherwise(F.lit("20"))
    return F.concat(md, century, yy)


def _serial_day(t: Column) -> Column:
    days = F.floor(t.try_cast("double"))
    return F.when(days <= _MAX_SERIAL_DAY, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days.cast("int")))


def date(c: Column | str, trimmed: bool = False) -> Column:
    """A cell as a date.

    Shapes, first match decides: ``yyyy-MM-dd`` prefix; ``M/d/yyyy`` prefix;
    ``M/d/yy`` followed by whitespace or the end; an unsigned number, floored,
    as days after 1899-12-30 (NULL past year 9999).  ``trimmed`` says the
    column already went through :func:`text`, so it is not trimmed again.
    """
    t = _col(c) if trimmed else text(c)
    return (
        F.when(t.rlike(_ISO_DATE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(t.rlike(_US_DATE), F.try_to_date(F.regexp_extract(t, _US_DATE, 0), "M/d/yyyy"))
        .when(t.rlike(_US_SHORT_DATE + r"(\s|$)"), F.try_to_date(_expand_short_year(t), "M/d/yyyy"))
        .when(t.rlike(_SERIAL), _serial_day(t))
    )


def _wall_clock(t: Column, pattern: str) -> Column:
    # Parsed in the session zone (UTC), so the instant's UTC reading is the wall clock.
    return F.try_to_timestamp(t, F.lit(pattern))


def timestamp(c: Column | str, zone: str = DEFAULT_ZONE, trimmed: bool = False) -> Column:
    """A cell holding a wall-clock time in ``zone``, as a UTC instant.

    Shapes, first match decides: ISO date, ``T`` or blank, ``H:mm:ss``; ISO date;
    ``M/d/yyyy H:mm:ss``; ``M/d/yyyy``; ``M/d/yy``; a serial day number with a
    fraction, rounded to the second.  A time without seconds, with a fraction of a
    second or with a zone suffix matches a shape but fails to parse: NULL.
    """
    t = _col(c) if trimmed else text(c)
    spaced = F.regexp_replace(t, r"\s+", " ")
    serial_seconds = F.round(t.try_cast("double") * 86400)
    wall = (
        F.when(
            t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{1,2}:\d{2}"),
            _wall_clock(F.regexp_replace(t, "T", " "), "yyyy-MM-dd H:mm:ss"),
        )
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), _wall_clock(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}"), _wall_clock(spaced, "M/d/yyyy H:mm:ss"))
        .when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), _wall_clock(t, "M/d/yyyy"))
        .when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), _wall_clock(_expand_short_year(t), "M/d/yyyy"))
        .when(
            t.rlike(_SERIAL) & (serial_seconds < (_MAX_SERIAL_DAY + 1) * 86400),
            F.timestamp_seconds(serial_seconds.cast("bigint") + _SERIAL_EPOCH_SECONDS),
        )
    )
    return F.to_utc_timestamp(wall, zone)


def typed(kind: str, trimmed_cell: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Type an already-trimmed cell (see :func:`text`) as ``kind``."""
    if kind == "string":
        return trimmed_cell
    if kind == "lower":
        return F.lower(trimmed_cell)
    if kind == "int":
        return integer(trimmed_cell, trimmed=True)
    if kind == "flag":
        return flag(trimmed_cell, trimmed=True)
    if kind == "date":
        return date(trimmed_cell, trimmed=True)
    if kind == "timestamp":
        return timestamp(trimmed_cell, zone, trimmed=True)
    raise ValueError(f"unknown cell kind {kind!r}")


CELL_KINDS = ("string", "lower", "int", "flag", "date", "timestamp")
