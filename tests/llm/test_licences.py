import random

import pyarrow as pa
import pytest

from sensorwatch.llm.licences import TEMPLATES, Templates, align, find_licences

INDEX = Templates(TEMPLATES)


def test_alignment_is_increasing_and_finds_edits():
    rng = random.Random(1)
    for _ in range(300):
        a = [rng.randint(0, 30) for _ in range(rng.randint(0, 30))]
        b = [x for x in a if rng.random() < 0.8]
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p < r and q < s for (p, q), (r, s) in zip(pairs, pairs[1:]))
    assert len(align(list(range(100)), [x for x in range(100) if x % 7])) == 85


def test_documents(spark):
    rng = random.Random(2)
    noise = lambda n: " ".join(rng.choice(["the", "of", "software", "a", "w%d" % rng.randint(0, 999)]) for _ in range(n))
    mit = TEMPLATES["MIT"].split()
    texts = [
        (1, noise(40) + "\nReleased under the MIT License.\n" + noise(20)), (2, noise(9) + " " + " ".join(w for i, w in enumerate(mit) if i % 12) + " " + noise(9)),
        (3, noise(3000)), (4, None), (5, ""), (6, " ".join(mit[:60])), (None, "LICENSED UNDER CC BY-NC 4.0!!"),
        (8, f"{TEMPLATES['GPL-3.0 notice']} {noise(30)} {TEMPLATES['GPL-3.0 notice']}"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in texts], "doc_id bigint, text string, licence string")
    got = sorted(((r.doc_id, r.licence, r.first_word) for r in find_licences(docs).collect()), key=str)
    assert got == sorted([(1, "MIT notice", 40), (2, "MIT", 9), (None, "CC-BY-NC-4.0 notice", 0), (8, "GPL-3.0 notice", 0), (8, "GPL-3.0 notice", 42)], key=str)
    assert find_licences(docs.limit(0)).count() == 0 and find_licences(docs, {}).count() == 0


@pytest.mark.parametrize("name", TEMPLATES)
def test_each_template_is_found_as_itself(name):
    texts = pa.array([f"some words before {TEMPLATES[name]} and some after"])
    found = [INDEX.names[x[1]] for x in INDEX.find(texts, 0.8)]
    assert len(found) == 1 and TEMPLATES[found[0]] == TEMPLATES[name]


@pytest.mark.parametrize("text, want", [
    ("Licensed under CC BY 4.0", ["CC-BY-4.0 short notice"]), ("GNU General Public License, version 2", []),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0 notice"]),
    ("Released under the BSD License.", ["BSD notice"]), ("Released under the Artistic License.", []),
    ("SPDX-License-Identifier: EPL-2.0", []), ("Licensed under CC BY 9.0", []),
])
def test_near_relatives_are_told_apart(text, want):
    assert [INDEX.names[x[1]] for x in INDEX.find(pa.array([text]), 0.8)] == want
