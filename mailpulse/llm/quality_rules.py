"""Rule-based quality filter whose limits follow each language and source.

Fixed cutoffs suit one kind of text and misjudge another. Here each
(lang, source) pair sets its own: mergeable quantile sketches summarise how
a measure spreads in that pair, and a document fails where it lies far
outside the bulk of its own kind. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.frames import by_key, kept_copy

_SPACES = " \t\n\x0b\x0c\r"
_SPACE_RUN = "[\\x20\\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _covered(starts: Column) -> Column:
    """Places covered by the windows that begin at the ascending ``starts``."""
    steps = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), lambda a, b: b - a)
    return F.aggregate(steps, F.lit(0), lambda total, step: total + F.least(F.coalesce(step, F.lit(WINDOW)), F.lit(WINDOW)))


def base_measures(docs: DataFrame) -> DataFrame:
    """The columns doc_id, lang and source, and five counts of every whole text.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier line) and n_repeat_words (words in five-word windows found
    twice or more, the first included). A null text counts as empty.
    """
    rows = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumn("_solid", F.translate("_text", _SPACES, ""))
    codes = F.transform(
        F.filter(F.split("_text", _SPACE_RUN, -1), lambda w: w != ""), lambda w: F.xxhash64(w)
    )
    rows = rows.withColumn("_codes", codes)
    places = F.when(F.size("_codes") >= WINDOW, F.sequence(F.lit(0), F.size("_codes") - WINDOW))
    windows = F.transform(places, lambda i: F.xxhash64(*(F.get("_codes", i + k) for k in range(WINDOW))))
    rows = rows.withColumn("_windows", windows)
    # Sorted by code and place, equal windows are neighbours. Most texts repeat none and skip the sort.
    placed = F.array_sort(F.transform("_windows", lambda code, i: F.struct(code.alias("code"), i.alias("at"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, placed))

    def has_twin(window: Column, i: Column) -> Column:
        before = F.get("_sorted", i - 1)["code"] == window["code"]
        after = F.get("_sorted", i + 1)["code"] == window["code"]
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    rows = rows.withColumn("_twins", F.sort_array(F.transform(F.filter("_sorted", has_twin), lambda w: w["at"])))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: F.translate(line, _SPACES, "") != "")
    return rows.select(
        "doc_id",
        "lang",
        "source",
        F.size("_codes").cast("long").alias("n_words"),
        F.length("_solid").cast("long").alias("word_chars"),
        (F.length("_solid") - F.length(F.translate("_solid", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("_n_lines"),
        F.size(F.array_distinct(lines)).cast("long").alias("_n_distinct_lines"),
        F.coalesce(_covered(F.col("_twins")), F.lit(0)).cast("long").alias("n_repeat_words"),
    ).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        (F.col("_n_lines") - F.col("_n_distinct_lines")).alias("n_dup_lines"), "n_repeat_words",
    )


def _ratios() -> dict[str, Column]:
    """Measures that get limits; each is comparable between short and long texts."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / words,
        "repeats": F.col("n_repeat_words") / words,
    }


# The least spread between the quartiles that a limit assumes, so that a kind
# of text without variation does not reject harmless ones.
_LEAST_SPREAD = {"word_length": 0.5, "symbols": 0.02, "dup_lines": 0.01, "repeats": 0.04}


# How far, in quartile ranges beyond the quartiles, a document may lie from its own language and source, and from its language.
WIDTH, LANGUAGE_WIDTH = 4.0, 12.0


def sketches(measured: DataFrame) -> DataFrame:
    """Per lang and source, one KLL sketch of every measure.

    Each task builds its own before the shuffle, so a pair with most of the
    rows costs no more than a rare one. Rows that fail the base rules do not
    take part.
    """
    sound = measured.where(~F.col("base_failed")).groupBy("lang", "source")
    return sound.agg(*(F.kll_sketch_agg_double(value).alias(name) for name, value in _ratios().items()))


def of_languages(pairs: DataFrame) -> DataFrame:
    """The sketches of every language, merged from those of its sources."""
    return pairs.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(name) for name in _ratios()))


def limits(sketched: DataFrame, width: float, suffix: str = "") -> DataFrame:
    """The sketches replaced by each measure's range: ``width`` quartile ranges beyond the quartiles."""

    def bound(name: str, sign: int) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(share)) for share in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(_LEAST_SPREAD[name])) * width
        return high + spread if sign > 0 else low - spread

    return sketched.select(
        *(c for c in sketched.columns if c not in _ratios()),
        *(bound(name, -1).alias(f"{name}_low{suffix}") for name in _ratios()),
        *(bound(name, 1).alias(f"{name}_high{suffix}") for name in _ratios()),
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """Base counts, ``base_failed`` and ``kept`` of every row.

    A row fails the base rules with fewer than 10 words or with more than a
    fifth of its words repeated. Of the others, a row is kept if its word
    length and its shares of symbols, repeated lines and repeated words lie
    within the limits of its own lang and source, and within the wider ones
    of its language: a source made only of junk sets limits that let it
    pass, its language does not. A null lang or source is a kind of its own.
    Reads doc_id, text, lang and source.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = kept_copy(base_measures(docs).withColumn("base_failed", failed), "measures")
    # Text keys in which null differs from every name, for a plain equality join.
    kind, language = F.to_json(F.struct("lang", "source")).alias("kind"), F.to_json(F.struct("lang")).alias("language")
    pairs = kept_copy(sketches(measured), "sketches")
    wide = limits(of_languages(pairs), LANGUAGE_WIDTH, "_wide").select(language, "*").drop("lang")
    own = limits(pairs, WIDTH).select(kind, language, "*").drop("lang", "source")
    table = kept_copy(own.join(wide, "language").drop("language"), "limits")
    inside = F.lit(True)
    for name, value in _ratios().items():
        for suffix in ("", "_wide"):
            inside = inside & value.between(F.col(f"{name}_low{suffix}"), F.col(f"{name}_high{suffix}"))
    judged = by_key(measured.select("*", kind), table, "kind")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).select(
        *measured.columns, "kept"
    )
