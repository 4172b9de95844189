import random
import re

import numpy as np

from sensorwatch.llm.personal_data import fixed_spans, learn_finder, find_personal_data, luhn, mask_personal_data, reliabilities


def plain(text):
    """The fixed patterns as plain regular expressions."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub(r"\D", "", m[0])
        total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d)))
        if 14 <= len(d) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(out, key=lambda s: (s[1], ["email", "ip", "card", "phone"].index(s[0])))


def test_fixed_spans_equal_plain_patterns():
    rng = random.Random(1)
    pieces = ["a", "b.c", "@", "x.com", ".", "-", "+", "1", "23", "456", "0", " ", " ", "(", ")", "é", "4111111111111111", "10.0.0.1", "+1 (555) 123-4567", "\n"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert [tuple(s) for s in fixed_spans(text)] == plain(text), text
    for text in ("1" * 200_000, "a" * 200_000 + "@", "@" * 100_000, "1." * 50_000, "+1" * 50_000):
        fixed_spans(text)


def test_expectation_maximisation_finds_the_reliable_labelers():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.4
    vote = lambda right: np.where(rng.random(4000) < right, truth, ~truth) * 2 - 1
    votes, n = np.unique(np.column_stack([vote(0.95), vote(0.9), vote(0.55), vote(0.85)]), axis=0, return_counts=True)
    p = reliabilities(votes, n.astype(float))
    one = [p[(votes == v).all(axis=1)][0] for v in ([1, 1, -1, 1], [-1, -1, 1, -1], [1, 1, -1, -1])]
    assert one[0] > 0.9 and one[1] < 0.1 and one[2] > 0.5


def test_documents(spark):
    # Made-up addresses and numbers.
    texts = [(1, "mail to ann@example.com or call +1 (555) 010-9999 now", 0), (2, None, 0), (3, "", 0), (4, "nothing 12 here", 0), (None, "ip 10.1.2.3", 0), (6, "é 4111 1111 1111 1111!", 0)]
    texts += [(10 + i, f"phone: 0{i}5 555 01{i}9", 0) for i in range(10, 40)] + [(100 + i, f"version {i}1-22-33", 0) for i in range(10, 40)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, spans int")
    finder = learn_finder(docs)
    got = {r.doc_id: r for r in find_personal_data(docs, finder).collect()}
    assert [tuple(s) for s in got[1].base] == [("email", 8, 23), ("phone", 32, 49)] and got[2].spans == got[3].spans == got[4].spans == []
    assert [tuple(s) for s in got[6].base] == [("card", 2, 21)] and luhn("4111111111111111")
    assert all(len(got[i].spans) == 1 and not got[i].base for i in range(20, 50)) and not any(got[i].spans for i in range(110, 140))
    masked = mask_personal_data(docs, finder)
    assert masked.columns == docs.columns
    new = {r.doc_id: r.text for r in masked.collect()}
    assert new[1] == "mail to [EMAIL] or call [PHONE] now" and new[2] is None and new[4] == texts[3][1] and new[None] == "ip [IP]"
    assert find_personal_data(docs.limit(0), learn_finder(docs.limit(0))).count() == 0


def test_digest_columns(spark, data_dir):
    import hashlib
    import os

    from sensorwatch.llm.personal_data import personal_data

    root = os.path.join(data_dir, "sf0.001")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    for r in personal_data(spark, root).collect():
        want = plain(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in want) for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
