import itertools
import random

import numpy as np

from sensorwatch.llm.language import _NAMES, FEATURES, Languages, drop_unknown_language, label_languages, learn_languages, viterbi


def test_viterbi_equals_trying_all_paths():
    rng = np.random.default_rng(1)
    sizes = [0, 1, 5, 6, 3, 0]
    scores, first = -rng.random((15, 3)).astype(np.float32) * 3, np.cumsum([0, *sizes])
    got = viterbi(scores, first, 1.5)
    for a, b in zip(first, first[1:]):
        value = lambda path: sum(scores[a + i, x] for i, x in enumerate(path)) - 1.5 * sum(x != y for x, y in zip(path, path[1:]))
        assert abs(value(tuple(got[a:b])) - max(map(value, itertools.product(range(3), repeat=b - a)))) < 1e-5


def test_languages_and_spans(spark):
    rng = random.Random(1)
    own = {"aa": ["lorat", "sunt", "dolet", "amin"], "bb": ["xyzzy", "qwick", "jumpf", "lazzy"], "ru": ["привет", "мир", "слово", "дело"]}
    text = lambda lang, n: " ".join(rng.choice(own[lang]) for _ in range(n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(list(own) * 30)] + [(900, None, "aa"), (901, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    languages = learn_languages(docs)
    assert languages.names == ["aa", "bb", "ru"]
    new = [(1, text("aa", 20) + "! " + text("bb", 12), 0), (2, text("ru", 3), 0), (3, None, 0), (4, "12 -- 3", 0), (5, "", 0), (None, text("bb", 9), 0), (7, text("bb", 9000), 0)]
    new = spark.createDataFrame(new, "doc_id bigint, text string, score int")
    got = {r.doc_id: r for r in label_languages(new, languages).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "aa", 2: "ru", 3: "und", 4: "und", 5: "und", None: "bb", 7: "bb"}
    assert [tuple(s) for s in got[1].spans] == [("aa", 0, 20), ("bb", 20, 12)] and got[4].spans == [] and got[3].score == 0
    kept = drop_unknown_language(new, languages)
    assert kept.columns == new.columns and {r.doc_id for r in kept.collect()} == {1, 2, None, 7}
    assert label_languages(new.limit(0), languages).count() == 0
    assert {r.lang_pred for r in label_languages(new, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_texts_in_unlearned_scripts_are_unknown_and_stay_where_nothing_is_learned(spark):
    labelled = spark.createDataFrame([(i, "lorat sunt dolet amin", "aa") for i in range(9)] + [(i + 9, "xyzzy qwick jumpf", "bb") for i in range(9)], "doc_id bigint, text string, lang string")
    docs = spark.createDataFrame([(1, "привет мир слово"), (2, "lorat sunt мир dolet"), (3, "12 -- 3"), (4, None)], "doc_id bigint, text string")
    languages = learn_languages(labelled)
    got = {r.doc_id: r for r in label_languages(docs, languages).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "und", 2: "aa", 3: "und", 4: "und"}
    assert [tuple(s) for s in got[2].spans] == [("aa", 0, 2), ("und", 2, 1), ("aa", 3, 1)]
    assert {r.doc_id for r in drop_unknown_language(docs, languages).collect()} == {2}
    assert {r.doc_id for r in drop_unknown_language(docs, learn_languages(labelled.limit(0))).collect()} == {1, 2}
    sure = {r.doc_id: (r.lang_pred, r.score) for r in label_languages(docs, languages, learned=True).collect()}
    assert sure == {1: ("aa", 0), 2: ("aa", 14 / 17), 3: ("und", 0), 4: ("und", 0)}


def test_words_of_one_letter_score_the_same_wherever_they_stand():
    rng = np.random.default_rng(2)
    languages = Languages(["aa", "bb"], rng.integers(0, 9, (FEATURES, 2)), np.ones((len(_NAMES), 2)))
    words = ["a", "lorat", "i", "é", "мир", "x"]
    alone = np.concatenate([languages.score([w]) for w in words])
    assert np.allclose(languages.score(words), alone) and np.allclose(languages.score(words[::-1]), alone[::-1])


def test_texts_of_one_letter_get_a_language(spark):
    labelled = spark.createDataFrame([(i, "a lorat y sunt", "aa") for i in range(9)], "doc_id bigint, text string, lang string")
    docs = spark.createDataFrame([(1, "a"), (2, "Y y"), (3, "lorat a")], "doc_id bigint, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in label_languages(docs, learn_languages(labelled), learned=True).collect()}
    assert got == {1: ("aa", 1), 2: ("aa", 1), 3: ("aa", 1)}
