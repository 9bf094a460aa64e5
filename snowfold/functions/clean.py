"""Blank handling and text-to-type conversion.

A value is *blank* when it is NULL or exactly ''. Values made only of spaces are not blank, and
no function here trims, case-folds or normalises text. A non-blank value that does not convert
(or overflows) raises an error and fails the query, whatever the session's ANSI setting; the
``try_`` variants return NULL instead and are used by the checks that report such values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with optional zero padding: 1/5/2021 and 01/05/2021 are the same date.
DATE_PATTERN = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def non_blank(*cols: str | Column) -> Column:
    """True when every listed column is neither NULL nor ''."""
    cond = F.lit(True)
    for c in cols:
        c = _col(c)
        cond = cond & c.isNotNull() & (c != F.lit(""))
    return cond


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; everything else is kept exactly."""
    return F.nullif(_col(c), F.lit(""))


def guarded(cond: Column, value: Column) -> Column:
    """The value where the condition holds, else NULL."""
    return F.when(cond, value)


def _strict(text: str | Column, converted: Column, target: str) -> Column:
    """The converted value, raising an error for non-blank text that did not convert."""
    text = _col(text)
    message = F.concat(F.lit(f"cannot convert to {target}: '"), text, F.lit("'"))
    return F.coalesce(converted, F.when(non_blank(text), F.raise_error(message)))


def cast_int(c: str | Column) -> Column:
    """Text to a 32-bit integer; blank gives NULL, other non-integer text fails the query."""
    return _strict(c, try_int(c), "int")


def cast_decimal(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Text to decimal(p, s), rounded half away from zero; overflow or bad text fails."""
    return _strict(c, try_decimal(c, precision, scale), f"decimal({precision},{scale})")


def parse_date(c: str | Column) -> Column:
    """Month/day/year text to a date; blank gives NULL, an invalid date fails."""
    return _strict(c, try_parse_date(c), "date")


def try_int(c: str | Column) -> Column:
    return blank_to_null(c).try_cast("int")


def try_decimal(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    return blank_to_null(c).try_cast(f"decimal({precision},{scale})")


def try_parse_date(c: str | Column) -> Column:
    return F.try_to_date(blank_to_null(c), DATE_PATTERN)


def date_parts(d: str | Column) -> dict[str, Column]:
    """Calendar year, month, day and quarter of a date, as integers."""
    d = _col(d)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
    }


def cut_spaces(c: str | Column, width: int) -> Column:
    """Text that exceeds a column's width by trailing spaces alone, cut to it; all other text as it is."""
    c = _col(c)
    return F.when((F.length(c) > width) & (F.length(F.rtrim(c)) <= width), F.substring(c, 1, width)).otherwise(c)


def fit_text(c: str | Column, width: int) -> Column:
    """Text as a column of the given width stores it; text that is too long fails the query."""
    cut = cut_spaces(c, width)
    return F.when(F.length(cut) > width, F.raise_error(F.concat(F.lit(f"longer than {width} characters: "), cut))).otherwise(cut)


def concat_strings(*parts: str | Column) -> Column:
    """Concatenation where any NULL part makes the result NULL (unlike concat_ws)."""
    return F.concat(*[_col(p) for p in parts])
