"""Parts of panel variable names such as ``kp16_650a``.

``kp<wave>_<stem>``: the wave is the digits after ``kp``, the stem the rest
after the first underscore, and the person (candidate or item) suffix is a
final letter a-z with optional digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIABLE_NAME = r"^kp([0-9]+)_(.+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_wave_variable(col: Column | str) -> Column:
    return _c(col).rlike(r"(?s)" + VARIABLE_NAME)


def name_wave(col: Column | str) -> Column:
    """Digits after 'kp' as a string, null for names of another form."""
    return F.when(is_wave_variable(col), F.regexp_extract(_c(col), r"(?s)" + VARIABLE_NAME, 1))


def name_stem(col: Column | str) -> Column:
    """Text after 'kp<digits>_', null for names of another form."""
    return F.when(is_wave_variable(col), F.regexp_extract(_c(col), r"(?s)" + VARIABLE_NAME, 2))


def name_person(col: Column | str) -> Column:
    """Final letter a-z plus optional digits of a wave variable name, else null."""
    return F.when(is_wave_variable(col), F.regexp_substr(_c(col), F.lit(r"[a-z][0-9]*$")))
