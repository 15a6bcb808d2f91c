"""The prefix trie against sets of whole turn sequences. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from orderlane.llm.conversation_trie import NODE, ending_digests, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, size string"


def rows_of(conversations):
    return [(c, i if i else None, role, text, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def expected(sequences):
    members = defaultdict(list)
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = lambda top: [n for n in members if n[:len(top)] == top]
    leaf = lambda node: not any(len(n) == len(node) + 1 for n in below(node))
    return sorted(
        (len(n), min(c), min(members[n[:-1]]) if n else -1, len(c), sum(len(m) == len(n) + 1 for m in below(n)), sum(map(leaf, below(n))),
         sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below(n) if m),
         hashlib.sha256(",".join(str(x) for x in sorted(c) if sequences[x] == n).encode()).hexdigest() if any(sequences[x] == n for x in c) else "")
        for n, c in members.items())


def found(turns, branches=None):
    trie = prefix_trie(turns, branches)
    rows = trie.nodes.join(ending_digests(trie.ends), NODE, "left").collect()
    return sorted((r["depth"], r["conv_id"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                   r["saved"], r["ids_sha256"] or "") for r in rows)


def test_trie_of_stored_and_branched_conversations(spark):
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "", "bot"]), rng.choice(["hi", "é", "", "yes", "no"]))
    long = tuple(turn() for _ in range(400))
    stored = {c: tuple(turn() for _ in range(rng.randint(1, 5))) for c in range(60)}
    stored |= {70: long, 71: long[:200] + (("bot", "end"),), 72: long, **{c: stored[3] for c in range(80, 110)}}
    table = spark.createDataFrame(rng.sample(rows_of(stored), sum(map(len, stored.values()))), TURNS)
    assert found(table) == expected(stored)

    branches = {c: (rng.choice([*stored, 999]), rng.randint(0, 8)) for c in stored} | {71: (70, 300), 72: (70, 390), 5: (70, 350), 6: (999, 8)}
    built = {c: stored.get(base, ())[:head] + stored[c][head:] for c, (base, head) in branches.items()}
    assert any(not turns for turns in built.values())
    assert found(table, spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, head long")) == expected(built)


def test_empty_and_null_conversations(spark):
    nulls = spark.createDataFrame([(None, 1, "user", "a", 1, ""), (4, None, None, None, 1, "")], TURNS)
    assert [row[:7] for row in found(nulls)] == [(0, 4, -1, 1, 1, 1, 0), (1, 4, 4, 1, 0, 1, 0)]
    assert found(nulls.limit(0)) == []
