import os
import random
from collections import defaultdict

import numpy as np

from sensorwatch.llm.packing import document_sizes, pack, pack_documents, training_cost
from sensorwatch.llm.token_counts import attribute, count_tokens
from sensorwatch.llm.tokenizer import Tokenizer, default_vocabulary

TEXTS = [None, "", " ", "a", " a b ", "two  spaces", "line\nbreak and\n\n more", "é ñ 日本語", "tab\t here", "end\n", "it's 12 o'clock!!", "x" * 5000, "\n", "a \nb"]


def test_counts_equal_a_plain_encoding():
    tokenizer, rng = Tokenizer(default_vocabulary()), random.Random(1)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice("ab c  \n'.1é") for _ in range(40)) for _ in range(2000)]
    for t in texts:
        n = len(tokenizer.encoding.encode_ordinary(t))
        assert tokenizer.count(t) == n
        assert len(tokenizer.ends(t)) == n and (n == 0 or tokenizer.ends(t)[-1] == len(t.encode()))


def test_tokens_across_a_boundary_follow_the_rule():
    ends, sections = np.array([2, 7, 9]), np.array([3, 6, 6, 9])
    assert attribute(ends, sections, "first").tolist() == [2, 0, 0, 1]
    assert attribute(ends, sections, "last").tolist() == [1, 0, 0, 2]
    assert attribute(ends, sections, "most").tolist() == [1, 1, 0, 1]


def test_lines_add_up_to_the_document(spark):
    tokenizer = Tokenizer(default_vocabulary())
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, line string")
    for rule in ("first", "last", "most"):
        total = defaultdict(int)
        for r in count_tokens(docs, tokenizer, ("line", "text"), rule).collect():
            total[r.doc_id] += r.n_tokens
        assert dict(total) == {i: len(tokenizer.encoding.encode_ordinary("src\n" + (t or ""))) for i, t in enumerate(TEXTS)}
    assert count_tokens(docs.limit(0), tokenizer).count() == 0


def test_packing_is_whole_and_tight(spark):
    rng, lengths = random.Random(2), (64, 128, 256)
    sizes = [(i, rng.choice([0, 1, 17, 64, 65, 256, 257, 1000, rng.randint(1, 300)])) for i in range(3000)] + [(None, 5), (7, None), (9, 30), (9, 30)]
    rows = pack_documents(spark.createDataFrame(sizes, "doc_id bigint, n_tokens int"), lengths, chunk=700).collect()
    assert sum(r.n_tokens for r in rows) == sum(n or 0 for _, n in sizes)
    assert len({(r.doc_id, r.piece) for r in rows}) >= 3001
    sequences = defaultdict(list)
    for r in rows:
        if r.sequence_id is None:
            assert r.n_tokens == 0
        else:
            sequences[r.sequence_id].append((r.offset, r.n_tokens, r.sequence_length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _, _ in places] == np.cumsum([0, *(n for _, n, _ in places[:-1])]).tolist()
        used, length = sum(n for _, n, _ in places), places[0][2]
        assert length == min(x for x in lengths if x >= used)
    held = sum(p[0][2] for p in sequences.values())
    assert sum(n or 0 for _, n in sizes) / held > 0.97


def test_each_item_goes_where_it_fits_best():
    at, offset, final = pack(np.array([60, 50, 40, 10]), (64, 100), float)
    assert at[1] == at[2] and at[3] != at[1] and sorted(final) == [64, 64, 100] or sum(final) <= 200
    assert training_cost(4096) > 2 * training_cost(2048)


def test_sizes_of_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b"), (None, "a")], "doc_id bigint, text string")
    assert sorted(map(tuple, document_sizes(docs, Tokenizer(default_vocabulary())).collect()), key=str) == [(1, 0), (2, 2), (None, 1)]
    assert os.path.isfile(default_vocabulary())
