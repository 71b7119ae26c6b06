"""Aligned tokens of two tokenizers, against a plain loop over all pairs of tokens."""

import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from mailpulse.llm import alignment
from mailpulse.llm.bpe import _byte_of_character, read_vocabulary
from mailpulse.llm.hashing import PerfectHash, build
from tests.llm.rows import nothing, odd_documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE = os.path.join(FOLDER, "byte_bpe_50k.json")


def pieces():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def by_loops(texts):
    a_model, b_model, letters = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_proto=pieces()), _byte_of_character()
    a_model.encode_special_tokens = True
    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        if b"".join(b_bytes) != (" " + text).encode():
            found.append(None)
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_spans, strict=True) for y, (t, f) in zip(b, b_spans, strict=True) if s < f and t < e]
        groups, last = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            inside = [",".join(str(i) for i, (s, _) in zip(ids, at, strict=True) if last <= s < end) for ids, at in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(inside))
            last = end
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(link for x in found if x for link in x[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (*x[:3], len(x[3]), sum(counts[k] == best[k[1]] for k in x[3]), sum(counts[k] for k in x[3]), x[4]) if x else (0, 0, 0, 0, 0, 0, "")
        for x in found
    ], len(counts)


def odd_texts():
    # Made up: white space runs, a special token's text, the piece model's own space sign, characters of four bytes.
    texts = [None, "", " ", "a", "  two  spaces ", "end \n\n next\tline", "x <|endoftext|> y", "a▁b c", "日本 🙂🙂 ok", "<s> </s>", "\x1c odd\x85 　 wide"]
    return texts + [prose(i, 40).replace(" ", "  ", i % 3) for i in range(12)] + [prose(1, 40), "q" * 400]


def test_equals_loops(spark):
    texts = odd_texts()
    want, n_pairs = by_loops(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(4)
    for at_once in (alignment.PAIRS_AT_ONCE, n_pairs // 3):
        rows = alignment.align_documents(docs, read_vocabulary(BYTE_BPE), pieces(), at_once).orderBy("i").collect()
        assert [tuple(row)[2:] for row in rows] == want


def test_white_space_at_the_edges_stays_with_its_text(spark):
    # Made up: texts that begin or end with white space, many of them in one task.
    texts = [f"{before}word{i} and more{after}" for i, before in enumerate(["", " ", "\n", "\t ", "  "]) for after in ["", " ", "\n", "  ", " \n\n"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    rows = alignment.align_documents(docs, read_vocabulary(BYTE_BPE), pieces()).orderBy("i").collect()
    assert [tuple(row)[2:] for row in rows] == by_loops(texts)[0]


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("score", "n_best")
    rows = alignment.align_documents(docs, read_vocabulary(BYTE_BPE), pieces())
    assert rows.count() == docs.count() and rows.columns.count("n_best") == 1
    assert alignment.align_documents(nothing(spark), read_vocabulary(BYTE_BPE), pieces()).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 50, 20_000))
    number = PerfectHash([build(keys[keys % 3 == part]) for part in range(3)])
    assert sorted(number(keys)) == list(range(len(keys))) and len(number) == len(keys)
    assert len(PerfectHash([])) == 0
