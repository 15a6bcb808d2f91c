"""Packing a corpus of many small sources that comes sorted by source. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

from orderlane.llm.packing import packed_sequences
from orderlane.llm.queries import tokenizer_file


def test_every_stretch_holds_all_small_sources(spark):
    rows = [(s * 10 + i, f"s{s:04d}" if s else None, " ".join(["word"] * (8 + (s + i) % 5))) for s in range(1500) for i in range(8)]
    rows += [(10**6 + i, "large", "word " * 40) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").coalesce(4)
    pieces = packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"), length=64, window=16).collect()
    total = sum(p["length"] for p in pieces)
    assert total == sum(p["doc_tokens"] for p in pieces if p["start"] == 0) and len({p["id"] for p in pieces}) == len(rows)
    spans = sorted((p["sequence_id"], p["offset"], p["length"], p["id"]) for p in pieces)
    source = {i: s for i, s, _ in rows}
    eighths, passed = [Counter() for _ in range(8)], 0
    for _, _, length, i in spans:
        eighths[min(7, 8 * passed // total)][source[i]] += length
        passed += length
    sizes = sum(eighths, Counter())
    for part in eighths:
        assert all(abs(part[s] - n / 8) <= 26 for s, n in sizes.items() if s != "large")
        assert abs(part["large"] - sizes["large"] / 8) <= 2 * 16 * 64
