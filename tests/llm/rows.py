"""Small made-up document tables with the odd rows that every operator must take."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choice(["ta", "ri", "mo", "lé", "su", "ken"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return re.sub(r"(\S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+) ", "\\1.\n", " ".join(made))


def odd_documents(spark):
    """Null, empty, blank, tiny, repeated and very long texts, null attributes and clashing extra columns."""
    long = prose(1, 400)
    texts = [None, "", " \n\t ", "one", "one two three four", long, long, long.replace("ta", "TA", 3), prose(2, 9000),
             long + "\n" + prose(3, 60), "a" * 5000, long.replace("\n", "\nx ", 1), "same line of just six words\n" * 3]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
