import random

from sensorwatch.llm.toxicity import learn_toxicity, score_toxicity


def test_held_out_accuracy(spark):
    # Invented words stand in for insults.
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ba", "ke", "lo", "mi", "tu", "ra"]) for _ in range(rng.randint(2, 4)))
    rows = []
    for i in range(900):
        rude, threat = rng.random() < 0.3, rng.random() < 0.1
        text = [word() for _ in range(rng.randint(5, 80))]
        text += [rng.choice(["grumpf", "snork"]) + rng.choice(["", "er", "ling"]) for _ in range(2 * (rude or threat))] + ["zapper"] * threat
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(rude or threat), int(threat)))
    labelled = spark.createDataFrame(rows[:600] + [(5000, None, 1, 1), (5001, "x", None, 0)], "doc_id bigint, text string, rude int, threat int")
    chain = learn_toxicity(labelled.select("doc_id", "text"), labelled.drop("text"), ["rude", "threat"])
    new = spark.createDataFrame(rows[600:] + [(7000, None, 0, 0), (7001, "", 0, 0), (None, "snork " * 9000, 0, 0)], "doc_id bigint, text string, rude int, threat int")
    got = {r.doc_id: r for r in score_toxicity(new, chain).collect()}
    assert sum((got[i].rude > 0.5) == y and (got[i].threat > 0.5) == z for i, _, y, z in rows[600:]) >= 297
    assert got[7000].rude is None and got[7001].rude < 0.5 and got[None].rude > 0.5
    assert score_toxicity(new.limit(0), chain).count() == 0
