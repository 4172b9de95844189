import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorwatch.llm.token_alignment import ByteTokenizer, PieceTokenizer, align_tokens, merge, summarise_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@given(st.sets(st.integers(1, 60), min_size=1), st.sets(st.integers(1, 60), min_size=1), st.sets(st.integers(1, 59)))
@settings(max_examples=200, deadline=None)
def test_merge_finds_the_common_ends(a, b, begins):
    a, b = np.array(sorted(a)), np.array(sorted(b))
    i, j = merge(a, b, np.array(sorted({0, *begins})))
    common = np.intersect1d(a, b)
    assert a[i].tolist() == b[j].tolist() == common.tolist()


def test_summary_matches_a_plain_alignment(spark, files):
    # Texts made up for the test: odd spaces, special tokens as plain text, a character that marks spaces in pieces, and a long text.
    texts = ["the turbine stopped", "the turbine stopped", None, "", " ", "two  spaces\n\tand é漢字 🙂", "<|endoftext|> </s> <unk>", "a ▁ mark",
             "x", " lead and trail ", "wind farm output " * 900, "\x00 null byte", "ab" * 700]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a string")
    tokenizers = ByteTokenizer(files[0]), PieceTokenizer(files[1])
    found = {r.doc_id: r for r in summarise_alignment(docs, *tokenizers).collect()}
    aligned = {r.doc_id: r for r in align_tokens(docs, *tokenizers).collect()}

    one = Tokenizer.from_file(files[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=files[1])
    plain = ByteTokenizer(files[0]).bytes
    groups, links = {}, Counter()
    for i, text in enumerate(texts):
        groups[i] = []
        a, b = one.encode(f" {text}", add_special_tokens=False).ids if text else [], two.encode(text or "")
        pieces = [bytes([int(two.id_to_piece(x)[3:5], 16)]) if two.is_byte(x) else two.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or b"".join(pieces) != f" {text}".encode():
            continue
        left, right, x, y = [], [], 0, 0
        a, b = list(a), list(zip(b, pieces))
        while a or b:
            if x <= y:
                left.append(a.pop(0))
                x += len(plain[left[-1]])
            else:
                right.append(b[0][0])
                y += len(b.pop(0)[1])
            if x == y:
                groups[i].append((left, right))
                links[left[-1], right[-1]] += 1
                left, right = [], []
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    assert len(groups[7]) == 0 and len(groups[6]) > 0
    for i, own in groups.items():
        pairs = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        expected = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own), sum(links[p] == best[p[1]] for p in pairs),
                    sum(links[p] for p in pairs), hashlib.sha256(text.encode()).hexdigest() if own else "")
        assert tuple(found[i])[1:] == expected, i
        assert (aligned[i].a, aligned[i].b) == ([x for a, _ in own for x in a], [x for _, b in own for x in b])
        assert (aligned[i].a_sizes, aligned[i].b_sizes) == ([len(a) for a, _ in own], [len(b) for _, b in own])


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert summarise_alignment(docs, ByteTokenizer(files[0]), PieceTokenizer(files[1])).collect() == []
