"""Duplicate removal against brute force over small tables."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from mailpulse.llm import exact_dedup, line_dedup, minhash, suffix_dedup
from tests.llm.rows import lower, nothing, odd_documents, prose, words


def _components(texts):
    sets = {}
    for key, text in texts.items():
        w = words(lower(text))
        sets[key] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label, {key: len(s) for key, s in sets.items()}


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(5, 80).split(" ")
    # Copies drift word by word, so the ends of the chain are linked only through its middle.
    chain = {100 + i: " ".join(["new"] * i + base[i:]) for i in range(12)}
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(list(chain.items()), "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    label, sizes = _components(texts)
    got = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        key: (sizes[key], label[key], label[key] == key) for key in texts
    }
    assert len(got) == len(texts)


def test_near_duplicates_beyond_the_representative(spark):
    """Copies of one text, each with a change of its own: some are linked only among themselves."""
    base = prose(6, 90).split()
    rows = []
    for i in range(60):
        changed = list(base)
        for k in range(i % 4):
            changed[(7 * i + 29 * k) % len(base)] = f"w{i}x{k}"
        rows.append((i + 1, " ".join(changed)))
    label, _ = _components(dict(rows))
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == label


def test_corpus_keeps_one_of_documents_at_similarity_0_8(spark):
    base = [f"w{i}" for i in range(55)]
    # One changed word leaves 46 of 56 shingles shared (0.82), two leave 41 of 61 (0.67).
    one, two = base[:20] + ["x"] + base[21:], base[:10] + ["y"] + base[11:40] + ["z"] + base[41:]
    rows = [(i, " ".join(text), "en", "s", 0) for i, text in enumerate((base, one, two))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {0, 2}


def test_repeated_strings_equal_brute_force(spark):
    docs = odd_documents(spark)
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    count = Counter(b[i : i + 200] for b in raw.values() for i in range(len(b) - 199))
    for row in suffix_dedup.remove_repeats(docs).collect():
        text = raw[row.doc_id]
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        assert bytes(row.kept) == bytes(c for c, gone in zip(text, covered) if not gone)
        assert row.n_removed == sum(covered) and row.n_bytes == len(text)
        assert len(row.removed) == len(bytes(covered).replace(b"\0", b" ").split())


def test_few_rounds_order_the_suffixes(monkeypatch):
    passage = prose(1, 60).encode()[:290]
    texts = [prose(2, 80).encode()[:33] + passage, passage[5:] + prose(3, 80).encode()[:90], prose(4, 80).encode()[:380]]
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    rounds, common = [], suffix_dedup._common
    monkeypatch.setattr(suffix_dedup, "_common", lambda *args: rounds.append(1) or common(*args))
    bounds = np.cumsum([0, *map(len, texts)])
    found = suffix_dedup.repeated_starts(np.frombuffer(b"".join(texts), dtype=np.uint8), bounds)
    assert found.tolist() == [count[t[i : i + 200]] > 1 for t in texts for i in range(len(t))]
    # Two comparisons a round; a text of 380 bytes has at most nine whole symbols.
    assert found.sum() == 2 * 86 and len(rounds) <= 2 * 9


def test_exact_duplicates(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/docs.parquet")
    groups = defaultdict(list)
    for r in odd_documents(spark).collect():
        groups[lower(r.text)].append(r.doc_id)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    state = f"{tmp_path}/state"
    got = exact_dedup.exact_duplicates(spark, f"{tmp_path}/docs.parquet", state).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    # New files join the groups that the state remembers.
    spark.createDataFrame([(99, "ONE", "en", "s", 3, "x", "y")], odd_documents(spark).schema).write.mode("append").parquet(
        f"{tmp_path}/docs.parquet"
    )
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark, f"{tmp_path}/docs.parquet", state).collect()}
    assert (got[3].keep_id, got[3].group_size, got[99].kept) == (99, 2, True)


def test_file_that_lands_during_exact_dedup(spark, tmp_path, monkeypatch):
    source, schema = f"{tmp_path}/docs.parquet", "doc_id long, text string"
    spark.createDataFrame([(1, "a"), (2, "A"), (3, None)], schema).write.parquet(source)
    update = exact_dedup.update_groups

    def update_then_land(*args):
        groups = update(*args)
        spark.createDataFrame([(9, "a"), (8, "new")], schema).write.mode("append").parquet(source)
        return groups

    monkeypatch.setattr(exact_dedup, "update_groups", update_then_land)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(spark, source).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True)}


def test_repeated_lines(spark):
    lines = ["a b c d e f g h i j k", "short line", "a b c d e f g h i j Z", "a b c d e f g h i j", "1 2 3 4 5",
             "1 2 3 4 5", "1 2 3 4 6", "short line", "a b X d e f g h i Y k"]
    docs = spark.createDataFrame([(2, "A B c d e f g h i j k\n\nnew 1 2 3 4"), (1, "\n".join(lines)), (3, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[1].text.split("\n") == [lines[i] for i in (0, 1, 4, 6, 7, 8)]
    assert (got[2].text, got[2].n_lines, got[2].n_removed) == ("\nnew 1 2 3 4", 2, 1)
    assert got[3].text is None
    assert line_dedup.remove_repeated_lines(odd_documents(spark)).count() == odd_documents(spark).count()


@pytest.mark.parametrize("job", [minhash.near_duplicates, suffix_dedup.remove_repeats, line_dedup.remove_repeated_lines])
def test_empty_tables(spark, job):
    assert job(nothing(spark)).count() == 0


def test_repeated_lines_equal_all_pairs(spark):
    """Lines with an edit at every place, runs of one word included, against all pairs of earlier lines."""
    rng = random.Random(4)
    lines = []
    for base in (list("abcdefghijkl"), list("aabbbccddeeee"), list("xyxyxyxyxyx"), ["w"] * 12):
        for _ in range(40):
            line = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(line))
                line[at : at + rng.randrange(2)] = rng.choice([[], ["n"], [line[at]], [str(rng.randrange(99))]])
            lines.append(line)
    rng.shuffle(lines)

    def near(one, two):
        if one == two:
            return True
        short, long = sorted((one, two), key=len)
        if len(short) < 10 or len(long) - len(short) > 1:
            return False
        if len(short) == len(long):
            return sum(a != b for a, b in zip(one, two)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    want = {(i // 8, i % 8) for i, line in enumerate(lines) if any(near(line, other) for other in lines[:i])}
    texts = ["\n".join(map(" ".join, lines[i : i + 8])) for i in range(0, len(lines), 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()} == want
    assert 20 < len(want) < len(lines) - 20


def test_repeated_lines_without_an_id(spark):
    line = "one two three four five"
    rows = [(None, line, "a"), (None, line, "b"), (1, line, "c"), (2, line, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, whole string")
    got = {(r.doc_id, r.text, r.whole, r.n_lines, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {(None, line, "a", 1, 0), (None, line, "b", 1, 0), (1, line, "c", 1, 0), (2, "", None, 1, 1)}


def test_two_texts_under_one_id(spark):
    line = "one two three four five"
    docs = spark.createDataFrame([(1, line + "\nonly here it stands now"), (1, "a unique first line here\n" + line), (2, line)], "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert got == [(1, "a unique first line here\n" + line), (1, "only here it stands now"), (2, "")]

    rows = [(5, prose(1, 60)), (5, prose(2, 60)), (7, prose(2, 60) + " end"), (8, prose(1, 60)), (8, prose(1, 60)), (None, prose(1, 60))]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 5, False), (8, 5, False)]


def test_corpus_keeps_one_of_repeated_rows(spark):
    text = prose(7, 50).replace("\n", " ")
    rows = [(3, text, "en", "s", 0), (3, text, "en", "s", 0), (None, text, "en", "s", 0), (4, prose(8, 50), "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.fresh_lines, corpus_pipeline.one_of_each):
        assert sorted(r.doc_id for r in stage(spark, docs, "").collect()) == [3, 4]
