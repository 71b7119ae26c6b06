"""Column expressions: the rules that classify one contact row."""

from mailpulse.functions.counters import counter_value
from mailpulse.functions.dates import day_of, parse_text_day
from mailpulse.functions.email import (
    EMAIL_PATTERN,
    WHITESPACE,
    clean_email,
    email_domain,
    email_key,
    has_email,
    is_valid_email,
    typed_domain,
)

__all__ = [
    "EMAIL_PATTERN",
    "WHITESPACE",
    "clean_email",
    "counter_value",
    "day_of",
    "email_domain",
    "email_key",
    "has_email",
    "is_valid_email",
    "parse_text_day",
    "typed_domain",
]
