"""Order-independent document fingerprints that can be updated paragraph by paragraph.

Every paragraph hashes to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each component modulo a power of two. Two
documents with the same paragraphs in any order have equal fingerprints, and
a paragraph is inserted or deleted by adding or subtracting its vector.

A vector has two parts. The first holds uniform values of the paragraph's
whole text and tells documents apart. The second adds up a random sign per
sentence and component, so the squared distance of two sums estimates how
many sentences the documents do not share.

Everything is built-in functions. Three components share one 64-bit word: 20
bits each and a spare bit that takes the carry of an addition, which a mask
then clears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 20
_LANES = [0, BITS + 1, 2 * (BITS + 1)]
_LOWEST = sum(1 << at for at in _LANES)
_VALUES = _LOWEST * ((1 << BITS) - 1)
_CARRIES = _LOWEST << BITS

EXACT_WORDS = 8
_SIGN_HASHES = 4
_SHIFTS = 12
SIGN_WORDS = _SIGN_HASHES * _SHIFTS

_SENTENCE_END = "[.!?\\n]\\s*"


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _add(a: Column, b: Column) -> Column:
    return (a + b).bitwiseAND(_long(_VALUES))


def _subtract(a: Column, b: Column) -> Column:
    return (a.bitwiseOR(_long(_CARRIES)) - b).bitwiseAND(_long(_VALUES))


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``df`` and the fingerprint of its column ``text`` as ``name`` (array of long).

    Paragraphs are the non-empty lines. A null or empty
    text has the fingerprint zero. An existing column ``name`` is replaced.
    Different paragraphs give equal fingerprints with a chance of about
    2**-450; likeness holds for texts of fewer than 500,000 sentences.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    sentences = F.filter(F.split(whole, _SENTENCE_END), lambda s: s != "")
    coded = df.withColumn("_lines", F.filter(F.split(whole, "\\n"), lambda p: p != "")).withColumn("_sentences", sentences)

    def hashed(texts: str, salt: int) -> Column:
        return F.transform(texts, lambda text: F.xxhash64(F.lit(salt), text))

    def uniform(k: int) -> Column:
        return F.aggregate(hashed("_lines", k), _long(0), lambda t, code: _add(t, code.bitwiseAND(_long(_VALUES))))

    coded = coded.select("*", *(hashed("_sentences", -1 - k).alias(f"_codes{k}") for k in range(_SIGN_HASHES)))

    n_sentences = F.size("_sentences").cast("long").bitwiseAND(_long((1 << BITS) - 1)) * _long(_LOWEST)

    def bits(code: Column, shift: Column) -> Column:
        return F.call_function("shiftright", code, shift).bitwiseAND(_long(_LOWEST))

    def signs(k: int) -> Column:
        """Sums of a sign per sentence: twice the number of set bits less the number of sentences."""
        return F.transform(
            F.sequence(F.lit(0), F.lit(_SHIFTS - 1)),
            lambda shift: F.aggregate(
                f"_codes{k}",
                _long(0),
                lambda total, code: _add(total, bits(code, shift)),
                lambda total: _subtract(_add(total, total), n_sentences),
            ),
        )

    words = F.concat(F.array(*map(uniform, range(EXACT_WORDS))), *map(signs, range(_SIGN_HASHES)))
    return coded.withColumn(name, words).drop("_lines", "_sentences", *(f"_codes{k}" for k in range(_SIGN_HASHES)))


def inserted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint after the paragraphs with the fingerprint ``paragraphs`` are added to the document."""
    return F.zip_with(fingerprint, paragraphs, _add)


def deleted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint after the paragraphs with the fingerprint ``paragraphs`` are taken from the document."""
    return F.zip_with(fingerprint, paragraphs, _subtract)


def _squares(words: Column) -> Column:
    """Sum of squares of the sign sums; the upper half of a component's values counts as negative."""

    def square(word: Column, at: int) -> Column:
        return F.pow(F.shiftright(F.shiftleft(word, 64 - BITS - at), 64 - BITS), F.lit(2.0))

    signs = F.slice(words, EXACT_WORDS + 1, SIGN_WORDS)
    return F.aggregate(signs, F.lit(0.0), lambda total, word: total + sum(square(word, at) for at in _LANES))


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are, from their fingerprints: 0 (no common sentence) to 1 (equal).

    Estimates the share of sentences in common, copies counted, with a
    standard error of about a tenth.
    """
    apart = _squares(F.zip_with(a, b, _subtract)) / F.nullif(_squares(a) + _squares(b), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - F.coalesce(apart, F.lit(1.0))))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""))
