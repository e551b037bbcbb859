"""Column expressions shared by the event roll-ups.

Every function here returns a ``pyspark.sql.Column`` built from built-in
functions only, so the expressions stay inside whole-stage code generation
and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working windows: an hour outside [lo, hi] counts as off-hours.
DESKTOP_HOURS = (8, 19)  # logons before 08:00 or from 20:00 on
AUTH_HOURS = (7, 20)  # attempts before 07:00 or from 21:00 on

# Lower-cased status values that mean a successful authentication attempt.
SUCCESS_WORDS = ("success", "ok", "true", "1")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts: str | Column) -> Column:
    """Monday (as a date) that starts the Monday-to-Sunday week of ``ts``."""
    return F.date_trunc("week", _col(ts)).cast("date")


def off_hours(ts: str | Column, window: tuple[int, int]) -> Column:
    """True when the hour of ``ts`` lies outside the inclusive ``window``."""
    lo, hi = window
    hour = F.hour(_col(ts))
    return (hour < lo) | (hour > hi)


def word_is(c: str | Column, word: str) -> Column:
    """Lower-cased equality with ``word``; no trimming, null is false."""
    return F.coalesce(F.lower(_col(c)) == F.lit(word), F.lit(False))


def success_flag(status: str | Column) -> Column:
    """1 when the lower-cased status is a success word, else 0 (null too)."""
    hit = F.lower(_col(status)).isin(*SUCCESS_WORDS)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0.0 when the division is undefined."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.coalesce(F.nanvl(ratio, F.lit(0.0)), F.lit(0.0))


def entity_key(user: str | Column, week: str | Column) -> Column:
    """``user|yyyy-MM-dd``, the key that names one user-week in reports."""
    return F.concat_ws("|", _col(user), F.date_format(_col(week), "yyyy-MM-dd"))


def sorted_distinct(arr: Column) -> Column:
    """Drop nulls and repeats from an array of strings and sort it."""
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def split_hash(seed: int, *cols: str | Column) -> Column:
    """A seeded 60-bit non-negative hash of ``cols``.

    The first 15 hex digits of an MD5 digest; the same integer can be computed
    in SQL engines that offer ``md5``, which keeps random splits checkable.
    """
    text = F.concat_ws("\u0001", F.lit(str(seed)), *[_col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
