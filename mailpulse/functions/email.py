"""Address rules: trimming, presence, format validity, identity and domain.

All rules are built-in Spark expressions, so they run inside whole-stage
codegen next to the scan instead of in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F and U+3000. Spark's plain trim() only removes spaces.
WHITESPACE = "".join(
    chr(c)
    for c in [
        *range(0x0009, 0x000D + 1),
        *range(0x001C, 0x0020 + 1),
        0x0085,
        0x00A0,
        0x1680,
        *range(0x2000, 0x200A + 1),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)

# A conservative address format: ASCII local part of letters, digits and
# . _ % + ' -, one @, a domain of letters, digits, dots and hyphens, and a
# top-level domain of two or more letters. \A and \z anchor the whole text
# (Java's $ would also accept a final newline).
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+'-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Text a missing address reads as under the legacy rules, which turned a
# NULL into a string.
NULL_AS_TEXT = "None"


def clean_email(email: Column, null_as_text: bool = False) -> Column:
    """The address with surrounding Unicode whitespace removed.

    Inner characters, case, zero-width spaces and byte-order marks stay.
    A NULL address stays NULL, unless ``null_as_text`` reads it as ``None``.
    """
    text = email.cast("string")
    if null_as_text:
        text = F.coalesce(text, F.lit(NULL_AS_TEXT))
    return F.btrim(text, F.lit(WHITESPACE))


def has_email(clean: Column) -> Column:
    """True when the cleaned address is not empty; NULL counts as empty."""
    return F.coalesce(clean != F.lit(""), F.lit(False))


def is_valid_email(clean: Column) -> Column:
    """True when the cleaned address matches the format; never NULL."""
    return F.coalesce(clean.rlike(EMAIL_PATTERN), F.lit(False))


def email_key(clean: Column) -> Column:
    """Case-insensitive identity of a valid address, NULL otherwise.

    There is no folding of dots or ``+tags``.
    """
    return F.when(is_valid_email(clean), F.lower(clean))


def email_domain(key: Column) -> Column:
    """The lower-case domain of a key: the text after its single ``@``."""
    return F.substring_index(key, "@", -1)


def typed_domain(clean: Column) -> Column:
    """Domain of a valid address with its case kept as typed."""
    return F.when(is_valid_email(clean), F.substring_index(clean, "@", -1))
