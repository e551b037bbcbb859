"""Built-in column expressions used throughout the library."""

from lookout.functions.events import (
    AUTH_HOURS,
    DESKTOP_HOURS,
    SUCCESS_WORDS,
    entity_key,
    off_hours,
    safe_ratio,
    sorted_distinct,
    split_hash,
    success_flag,
    week_start,
    word_is,
)
from lookout.functions.mail import (
    KEYWORDS,
    body_length,
    keyword_hit,
    keyword_pattern,
    mail_timestamp,
    sender_user,
)

__all__ = [
    "AUTH_HOURS",
    "DESKTOP_HOURS",
    "KEYWORDS",
    "SUCCESS_WORDS",
    "body_length",
    "entity_key",
    "keyword_hit",
    "keyword_pattern",
    "mail_timestamp",
    "off_hours",
    "safe_ratio",
    "sender_user",
    "sorted_distinct",
    "split_hash",
    "success_flag",
    "week_start",
    "word_is",
]
