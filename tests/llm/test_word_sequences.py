"""Periodic runs and repeated passages against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlane.llm.periodic_runs import find_runs, periodic_runs
from orderlane.llm.repeated_passages import without_repeats

DOCS = "doc_id long, text string, id string, version int, start string, starts int"


def documents(spark, rows, partitions=5):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in rows], DOCS).repartition(partitions)


def runs_by_definition(ids):
    """Every run of at least two periods, found by trying all periods at all places."""
    found = {}
    for period in range(1, len(ids) // 2 + 1):
        start = 0
        while start + period < len(ids):
            end = start
            while end + period < len(ids) and ids[end] == ids[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_the_definition():
    rng = random.Random(5)
    for _ in range(1500):
        n, letters = rng.randint(0, 90), rng.choice([1, 2, 3, 5])
        ids = [rng.randrange(letters) for _ in range(n)]
        if n > 5 and rng.random() < 0.6:
            start = rng.randrange(n)
            period = rng.randint(1, max(1, (n - start) // 2))
            ids[start:] = [ids[start + (i - start) % period] for i in range(start, n)]
            ids[rng.randrange(n)] = 9
        assert find_runs(np.array(ids, np.int64)) == runs_by_definition(ids)


def test_collapsed_texts(spark):
    long = " ".join(f"w{i % 997}" for i in range(9970))
    texts = [None, "", " \t", "so a b c a b c\na b c a b c end", "go go go go go", "no no no no no no", "x y " * 3 + "x", long, "\x1c a\x1c a\x1c a\x1c a\x1c a\x1c a\x1c"]
    rows = {r["id"]: r for r in periodic_runs(documents(spark, [*enumerate(texts), (None, "a b"), (None, "a b")])).collect() if r["id"] is not None}
    spans = {i: [tuple(run) for run in r["runs"]] for i, r in rows.items() if r["runs"]}
    assert spans == {3: [(1, 12, 3)], 5: [(0, 6, 1)], 7: [(0, 9970, 997)], 8: [(1, 6, 1)]}
    assert rows[3]["collapsed"] == "so a b c end" and rows[5]["collapsed"] == "no" and rows[0]["collapsed"] == ""
    assert len(rows[7]["collapsed"].split()) == 997 and rows[7]["strongest"]["period"] == 997
    assert rows[4]["strongest"] is None and periodic_runs(documents(spark, [])).count() == 0


def kept_by_definition(rows, window):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        if i is not None:
            for s in range(len(w) - window + 1):
                key = tuple(w[s:s + window])
                first[key] = min(first.get(key, i), i)
    result = []
    for i, w in words:
        gone = {s + k for s in range(len(w) - window + 1) if i is not None and first[tuple(w[s:s + window])] < i for k in range(window)}
        result.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return result


@pytest.mark.parametrize("window, shingle", [(6, 3), (7, 1), (50, 10)])
def test_repeated_passages_match_all_windows(spark, window, shingle):
    rng = random.Random(window)
    word = lambda: rng.choice(["a", "A", "b", "é", "the"]) + str(rng.randrange(40))
    passages = [" ".join(word() for _ in range(rng.randint(window - 2, 3 * window))) for _ in range(8)]
    own = lambda: " ".join(word() for _ in range(rng.randint(0, 60)))
    rows = [(i, f"{own()}\n{rng.choice(passages)} {own()}") for i in range(150)]
    rows += [(200 + i, passages[0]) for i in range(60)] + [(i, rows[7][1]) for i in (300, 301)] + [(5, passages[1]), (5, passages[1])]
    rows += [(400, None), (401, ""), (None, passages[0]), (402, "one one " * 80), (403, "one one " * 90)]
    got = [tuple(r) for r in without_repeats(documents(spark, rows), window=window, shingle=shingle).collect()]
    assert sorted(got, key=str) == sorted(kept_by_definition(rows, window), key=str)


def test_no_documents(spark):
    assert without_repeats(documents(spark, [])).count() == 0
