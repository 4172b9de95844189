import hashlib
import random
import zlib

import pytest

from sensorwatch.llm import conversation_trie as trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(rows, plan):
    """The same nodes from the rebuilt conversations themselves."""
    turns = {}
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(c, []).append((role or "", text or ""))
    built = {c: tuple(turns.get(base, [])[:h] + turns[c][h:]) for c, base, h in plan}
    members = {}
    for c, own in built.items():
        for d in range(len(own) + 1):
            members.setdefault(own[:d], []).append(c)
    nodes = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if len(q) == len(p) + 1)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if built[c] == path)
        nodes.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(len(p) == len(path) + 1 for p in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


def made_up_turns(seed):
    """Chat turns made up for the test: few texts, so that many conversations start alike; odd ones among them."""
    pick = random.Random(seed)
    rows = []
    for c in [*range(0, 30), *range(100, 125), 207, 208]:
        for turn in range(pick.choice((1, 2, 3, 5, 8))):
            rows.append((c, turn if pick.random() < 0.95 else None, pick.choice(("user", "bot", None)), pick.choice(("", "yes", "no", None, "Grüße 🙂"))))
    rows += rows[:9] + [(300 + c, t, "user", "same") for c in range(20) for t in range(12)] + [(None, 1, "user", "lost")]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_match_rebuilt_conversations(spark, seed):
    rows = made_up_turns(seed)
    plan = [(c, c - c % 100, zlib.crc32(str(c).encode()) % 6) for c in sorted({r[0] for r in rows} - {None})]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string")
    found = trie.conversation_trie(turns, spark.createDataFrame(plan, "conv_id long, base_id long, n_head long"))
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()), key=str) == plain_trie(rows, plan)


def test_long_conversation_over_many_partitions(spark):
    rows = [(c, t, "user", f"turn {t % 7}") for c in (1, 2) for t in range(300)] + [(0, 0, "user", "first")]
    plan = [(0, 0, 0), (1, 0, 1), (2, 1, 250)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), spark.createDataFrame(plan, "conv_id long, base_id long, n_head long")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found), key=str) == plain_trie(rows, plan)
    text = {(c, t + 1): x for c, t, _, x in rows}
    assert all(text[r.turn_conv_id, r.turn_pos] == f"turn {(r.depth - 1) % 7}" for r in found if r.conv_id and r.depth > 1)


def test_equal_hashes_of_unlike_turns_are_drawn_anew(spark, monkeypatch):
    seeds, members = [], trie._members

    def first_fails(turns, plan, seed):
        seeds.append(seed)
        return members(turns, plan, seed) if seed else None

    monkeypatch.setattr(trie, "_members", first_fails)
    rows, plan = [(1, 0, "user", "a")], [(1, 1, 0)]
    found = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), spark.createDataFrame(plan, "conv_id long, base_id long, n_head long"))
    assert found.count() == 2 and seeds == [0, 1]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(turns, spark.createDataFrame([], "conv_id long, base_id long, n_head long")).collect() == []
