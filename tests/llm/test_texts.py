"""Encoding, archives, mixing, rules and models over small tables."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailpulse.llm import bpe, mixing, quality_classifier, quality_rules, toxicity, warc
from tests.llm.rows import nothing, odd_documents, prose, words


def test_encoding_equals_the_library_and_round_trips(spark):
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library = Tokenizer.from_str(vocabulary)
    texts = ["<|endoftext|> a <|endoftext|>b" * 40, "  a   b  \n\n c " * 60, "don't  stop " * 90, " " * 500, "🙂 🙂  ok " * 80]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_documents(spark).select("doc_id", "text").union(more)
    for row in bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert bpe.encode_texts(nothing(spark), vocabulary).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<html>" + prose(1, 50) + "</html>"
    rows = [(5, "http://a.example/\r\nx", page), (2, None, page), (9, "u", page), (3, "u", "tiny"), (4, "u", "tiny"),
            (6, "u", None), *((100 + i, f"http://b.example/{i}", prose(i, 80)) for i in range(300))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/warc")).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        raw, row = (html or "").encode(), got[page_id]
        first = 2 if page_id in (5, 9) else None
        assert (row.record_type, row.refers_to) == ("revisit" if first else "response", first)
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert row.payload is None if first else bytes(row.payload) == raw
    empty = warc.write_archives(pages.where("false"), f"file://{tmp_path}/none")
    assert warc.read_archives(empty).count() == 0


def test_index_permutation():
    for size in (1, 2, 5, 17, 1000):
        order = mixing.permuted(np.arange(size), size, 3)
        assert sorted(order) == list(range(size))
        assert (mixing.permuted(order, size, 3, back=True) == np.arange(size)).all()


def test_targets_stop_at_three_times_the_size():
    got = {s.name: s.target for s in mixing.targets({"b": 10, "a": 600, None: 390})}
    assert got == {"a": pytest.approx(970 / 4), "b": 30, None: pytest.approx(970 * 3 / 4)}


def test_mix_meets_its_targets(spark):
    mixed = mixing.plan(odd_documents(spark), block_words=16, shards=4)
    rows = mixing.words_taken(mixed).collect()
    texts = {r.doc_id: r.text for r in odd_documents(spark).collect()}
    assert {r.doc_id: r.size for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    assert all(r.taken <= 3 * r.size for r in rows)
    for source in mixed.sources:
        mine = [r.taken for r in rows if r.target == source.target and r.source_size == source.size]
        assert sum(mine) == round(source.target)
    blocks = mixing.mixed_blocks(mixed).collect()
    assert sum(len(words(b.text)) for b in blocks) == sum(r.taken for r in rows)
    assert sorted(rows) == sorted(mixing.words_taken(mixing.plan(odd_documents(spark), block_words=16, shards=4)).collect())
    assert mixing.words_taken(mixing.plan(nothing(spark))).count() == 0


def test_rules_count_like_brute_force(spark):
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in quality_rules.apply_rules(docs).collect():
        text, w = texts[row.doc_id], words(texts[row.doc_id])
        seen = {}
        for i in range(len(w) - 4):
            seen.setdefault(tuple(w[i : i + 5]), []).append(i)
        repeated = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars) == (len(w), sum(map(len, w)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (row.base_failed and row.kept)
    assert quality_rules.apply_rules(nothing(spark)).count() == 0


def test_rules_find_planted_outliers(spark):
    """Junk is rejected alone in its source, in a source of only junk and among sound texts; sound texts stay."""
    junk = [" ".join(f"{w} #|$" for w in prose(i, 60).split()) for i in range(42)]
    rows = [(i, prose(i, 60), "en", f"s{i % 3}") for i in range(300)]
    rows += [(1000 + i, text, "en", "junk" if i < 40 else ("alone", "s1")[i - 40]) for i, text in enumerate(junk)]
    # Code has more symbols than prose, and a source of its own.
    rows += [(2000 + i, " ".join(w + " &" * (k % 9 == 0) for k, w in enumerate(prose(i, 60).split())), "en", "code") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs).collect()}
    assert {i for i, kept in got.items() if not kept} == set(range(1000, 1042))


def _labelled(spark, spoil, label):
    """Made-up prose, a third of it spoilt, with labels that say which."""
    rng = random.Random(4)
    rows = [(i, spoil(prose(i, 60), rng) if i % 3 == 0 else prose(i, 60), 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    bad = (F.col("doc_id") % 3 == 0).cast("int")
    return docs, docs.select("doc_id", (bad if label == "toxic" else 1 - bad).alias(label))


def test_quality_on_held_out_documents(spark):
    docs, labels = _labelled(spark, lambda text, rng: text.upper().replace(" ", "!! "), "quality")
    model = quality_classifier.train(docs, labels, F.col("doc_id") < 400)
    scored = quality_classifier.score_quality(docs.where("doc_id >= 400"), model, ["doc_id"]).collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 != 0) for r in scored]) > 0.97
    odd = quality_classifier.score_quality(odd_documents(spark), model, ["doc_id"]).collect()
    assert len(odd) == odd_documents(spark).count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.train(docs, labels.where("false"), F.lit(True)) is None


def test_toxicity_and_its_sentences_on_held_out_documents(spark):
    # "vilkram" is an invented insult.
    docs, labels = _labelled(spark, lambda text, rng: text + f" ta vilkram{rng.choice(['o', 'as'])} ri. Mo su.", "toxic")
    model = toxicity.train(docs, labels, F.col("doc_id") < 400)
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored]) > 0.97
    texts = {r.doc_id: r.text.encode() for r in docs.collect()}
    found = [texts[r.doc_id][s.start : s.end] for r in scored for s in r.offending]
    assert found and np.mean([b"vilkram" in s for s in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_documents(spark), model).collect())
