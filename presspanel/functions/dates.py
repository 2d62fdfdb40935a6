"""Date parsing for German article date lines, English load dates and survey times.

Failures give null instead of raising, as archive exports contain undated
articles, free text after dates and impossible days such as 31 February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German month names and their three-letter abbreviations, January to December.
GERMAN_MONTHS = ["januar", "februar", "märz", "april", "mai", "juni",
                 "juli", "august", "september", "oktober", "november", "dezember"]
GERMAN_MONTH_ABBREVIATIONS = ["jan", "feb", "mär", "apr", "mai", "jun",
                              "jul", "aug", "sep", "okt", "nov", "dez"]

# day '.' month year; month is a name, an abbreviation (optionally with '.') or a
# number with '.'; anything after the year must be separated by white space.
_GERMAN_DATE = (r"(?Us)^([0-9]{1,2})\s*\.\s*(?:(\p{L}+)|(\p{L}{3})\s*\.|([0-9]{1,2})\s*\.)"
                r"\s*([0-9]{4})(?:\s.*)?$")


def _month_number(name: Column) -> Column:
    lowered = F.lower(name)
    expr = None
    for number, (full, short) in enumerate(zip(GERMAN_MONTHS, GERMAN_MONTH_ABBREVIATIONS), start=1):
        cond = lowered.isin(full, short)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def parse_german_date(col: Column | str) -> Column:
    """Read a German date line such as ``Mittwoch, 3. März 2021`` or ``03.03.2021``.

    Everything before the first digit is removed. Unreadable text, a two-digit
    year or an impossible day gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    rest = F.regexp_replace(c, r"^[^0-9]+", "")
    matched = rest.rlike(_GERMAN_DATE)
    day = F.regexp_extract(rest, _GERMAN_DATE, 1)
    name = F.concat(F.regexp_extract(rest, _GERMAN_DATE, 2), F.regexp_extract(rest, _GERMAN_DATE, 3))
    month_num = F.regexp_extract(rest, _GERMAN_DATE, 4)
    year = F.regexp_extract(rest, _GERMAN_DATE, 5)
    month = F.when(name != "", _month_number(name)).otherwise(month_num.try_cast("int"))
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(matched & month.isNotNull(), iso.try_cast("date"))


def parse_load_date(col: Column | str) -> Column:
    """Read an English ``July 22, 2021`` or a numeric ``22.7.2021`` load date, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_to_date(c, "MMMM d, yyyy"), F.try_to_date(c, "d.M.yyyy"))


def to_day(col: Column | str) -> Column:
    """Date of a ``yyyy-MM-dd[ HH:mm:ss]`` text; null, empty or unreadable gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
