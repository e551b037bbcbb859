"""Column expressions for the mail export: sender user, send time, keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stems whose whole-word presence marks a disgruntled message.
KEYWORDS = ("resign", "quit", "leaving", "angry", "frustrat", "complain")

# A word character is a Unicode letter, a Unicode digit or an underscore.
_WORD = r"[\p{L}\p{N}_]"


def keyword_pattern(words: tuple[str, ...] = KEYWORDS) -> str:
    """Java regex matching any of ``words`` as a whole word."""
    alt = "|".join(words)
    return rf"(?<!{_WORD})({alt})(?!{_WORD})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sender_user(sender: str | Column) -> Column:
    """Leading run of characters that are not '@', white space or '>'.

    Case is kept and a leading '<' stays, so ``Name <X@host>`` gives ``Name``.
    An empty run or a null sender gives null.
    """
    run = F.regexp_extract(_col(sender), r"(?U)^([^@\s>]+)", 1)
    return F.when(run != F.lit(""), run)


def body_length(body: str | Column) -> Column:
    """Number of Unicode code points in the body, 0 for a null body."""
    return F.coalesce(F.length(_col(body)), F.lit(0)).cast("long")


def keyword_hit(body: str | Column, words: tuple[str, ...] = KEYWORDS) -> Column:
    """1 when the lower-cased body holds one of ``words`` as a whole word."""
    hit = F.lower(_col(body)).rlike(keyword_pattern(words))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


# Mail date text comes in three shapes; the clock as written is kept and any
# numeric offset or zone name is ignored.
_ISO = "yyyy-MM-dd HH:mm:ss"
_US = "M/d/yyyy H:mm:ss"
_RFC_CORE = r"^[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) [+-]\d{4}(?: \([A-Za-z]+\))?$"
_RFC = "d MMM yyyy HH:mm:ss"


def mail_timestamp(text: str | Column) -> Column:
    """Wall-clock ``timestamp_ntz`` parsed from mail date text, or null.

    Accepts ``2025-01-06 09:15:22``, ``Mon, 6 Jan 2025 09:15:22 -0800 (PST)``
    and ``1/6/2025 9:15:22``.  Anything else gives null, never an error.
    """
    t = _col(text)
    core = F.regexp_extract(t, _RFC_CORE, 1)
    parsed = F.coalesce(
        F.try_to_timestamp(t, F.lit(_ISO)),
        F.try_to_timestamp(F.when(core != F.lit(""), core), F.lit(_RFC)),
        F.try_to_timestamp(t, F.lit(_US)),
    )
    # Parsing and the cast both use the session zone, so the wall clock is kept.
    return parsed.cast("timestamp_ntz")
