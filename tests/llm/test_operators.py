"""The training-data operators against brute-force versions, the tokenizers' own library and exact round trips.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlane.llm import license_texts
from orderlane.llm import quality as Q
from orderlane.llm.decontaminate import benchmark_leaks
from orderlane.llm.html_blocks import blocks
from orderlane.llm.licenses import known_digests, license_scan
from orderlane.llm.license_texts import KNOWN_LICENSES
from orderlane.llm.lm_scoring import language_model_scores
from orderlane.llm.main_text import labelled_pages, main_text, train_chain
from orderlane.llm.nearest_codes import nearest_vectors
from orderlane.llm.packing import Mixture, packed_sequences
from orderlane.llm.queries import tokenizer_file
from orderlane.llm.simhash import fingerprint, near_duplicates
from orderlane.llm.token_transducer import token_counts
from orderlane.llm.warc import export_warc, read_archive, write_archive
from orderlane.llm.word_hashes import NOT_ALPHANUMERIC, hashed_words

RNG = random.Random(3)
WORDS = [a + b for a in ("ba", "ko", "ti", "mu", "re", "zal") for b in ("", "n", "sto", "li", "qua", "der", "é")]
ODD = [None, "", "  \t", "one", "Same words here", "same  WORDS here", "it's 12 o'clock…  <|endoftext|> x \x1c ½ 你好 İ Σ", "ab" * 3000 + " " + "z" * 700]
TEXTS = ODD + [" ".join(RNG.choices(WORDS, k=RNG.randint(5, 90))) for _ in range(60)]
DOCS = "doc_id long, text string, source string, lang string, id string, row int, score double"


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, None, "x", 1, 0.5) for i, t in enumerate(texts)], DOCS)


def low(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(spark):
    copies = TEXTS + [t + " tail" for t in TEXTS[10:40]] + TEXTS[:20]
    got = {r["id"]: r["component"] for r in near_duplicates(documents(spark, copies), radius=6).collect()}
    codes = [fingerprint(t) for t in copies]
    group = list(range(len(copies)))
    for _ in copies:
        after = [min(group[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= 6) for c in codes]
        if after == group:
            break
        group = after
    assert got == dict(enumerate(group))
    assert near_duplicates(documents(spark).limit(0)).count() == 0


def test_language_model_scores(spark):
    docs = documents(spark, TEXTS * 3)
    rows = language_model_scores(docs, F.col("doc_id") % 5 == 1).collect()
    counts = Counter(w for i, t in enumerate(TEXTS * 3) if i % 5 != 1 for w in [*low(t), None])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        tokens = [*low((TEXTS * 3)[r["id"]]), None]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert len(rows) == len(TEXTS) * 3
    assert language_model_scores(docs.limit(0), F.lit(False)).count() == 0
    assert language_model_scores(docs, F.lit(True)).filter("train_tokens = 0 AND abs(base_score) < 1e-9").count() == len(rows)


def test_token_counts_match_the_library(spark):
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    got = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(documents(spark), tokenizer_file("word_bpe_49k.json")).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_packing_keeps_every_id_once(spark):
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    pieces = packed_sequences(documents(spark), tokenizer_file("byte_bpe_50k.json"), length=64, window=4).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["id"] == i), key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert all(n == 64 or n & (n - 1) == 0 for n in ends.values())


@pytest.mark.parametrize("weights", [None, [0.5, 0.3, 0.2, 0.0]])
def test_windows_follow_the_mixture(weights):
    sizes = [7000, 3000, 901, 55]
    mixture = Mixture(sizes, weights, 16, 10)
    shares = weights or [n / sum(sizes) for n in sizes]
    for window in range(1, 12):
        assert all(abs(mixture.dealt(q, window) - s * 160 * window) <= 1 for q, s in enumerate(shares))
    assert [mixture.dealt(q, mixture.windows) for q in range(4)] == sizes


def test_archive_round_trip(spark, scratch_dir):
    long = "<p>" + "é" * 80
    pages = [(1, "u1", None), (2, None, "short"), (3, "u3", "short"), (9, "u9", long), (5, "u5", long), (7, "u7", long + "!")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/a")
    archive = read_archive(spark, f"{scratch_dir}/a")
    rows = {r["id"]: r for r in archive.collect()}
    assert {i: (r["url"], bytes(r["payload"]).decode()) for i, r in rows.items()} == {i: (u, h or "") for i, u, h in pages}
    assert {i: (r["kind"], r["refers_to"]) for i, r in rows.items() if r["kind"] == "revisit"} == {9: ("revisit", 5)}
    assert rows[7]["digest"] == hashlib.sha256((long + "!").encode()).hexdigest()
    export_warc(archive, f"{scratch_dir}/w")
    files = b"".join(bytes(r[0]) for r in spark.sparkContext.binaryFiles(f"{scratch_dir}/w/*.gz").map(lambda f: [__import__("gzip").decompress(f[1])]).collect())
    assert files.count(b"WARC/1.1\r\n") == len(pages)


def test_licenses(spark):
    mit = KNOWN_LICENSES[0][1]
    texts = ["Copyright (c) 2020 Someone\n\n" + mit.upper().replace("\n", "  \n"), mit + " and more", "Text.\nReleased under the M.I.T licence\nreleased under the MIT licence!", None, ""]
    got = {(r["id"], r["license"], r["whole_text"], r["lines"]) for r in license_scan(documents(spark, texts), known_digests(spark)).collect()}
    assert got == {(0, "MIT", True, 0), (2, "MIT", False, 1)}


def test_full_licenses_and_headers(spark):
    full = lambda name: (Path(license_texts.__file__).with_name("full_licenses") / f"{name}.txt").read_text("utf-8")
    header = full("Apache-2.0").partition("[name of copyright owner]")[2]
    notice = full("GPL-3.0").partition("<name of author>")[2].partition("Also add")[0]
    old = full("GPL-2.0").replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    texts = [full("Apache-2.0").replace("[yyyy] [name of copyright owner]", "2020 Someone"), "# Copyright 2020 Someone\n" + header.replace("\n", "\n# "),
             full("GPL-3.0").partition("How to Apply")[0], "    Copyright (C) 2020  Someone\n" + notice, old, full("CC0-1.0"), full("MPL-2.0"), full("LGPL-2.1")]
    got = {r["id"]: r["license"] for r in license_scan(documents(spark, texts), known_digests(spark)).filter("whole_text").collect()}
    assert got == dict(enumerate(["Apache-2.0", "Apache-2.0", "GPL-3.0", "GPL-3.0", "GPL-2.0", "CC0-1.0", "MPL-2.0", "LGPL-2.1"]))


def test_leaks_of_edited_items(spark):
    items = [(1, " ".join(RNG.choices(WORDS, k=30))), (2, "two words"), (3, None), (4, "")]
    edited = items[0][1].split()
    edited[7], edited[19] = "other", "changed"
    texts = TEXTS + ["Before. " + " ".join(edited).upper() + " after", "x " + items[0][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["id"], r["item"]) for r in benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(len(TEXTS), 1), (len(TEXTS) + 1, 1)}
    assert benchmark_leaks(documents(spark), benchmark.limit(0)).count() == 0


def test_leaks_without_long_intact_runs(spark):
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (3, 4, 7, 30)}
    replaced = lambda words, every: " ".join("other" if k % every == every - 1 else w for k, w in enumerate(words))
    texts = [replaced(items[30], 4), "so " + replaced(items[30], 3) + " on", replaced(items[7], 4), replaced(items[4], 3), f"{items[3][0]} other {items[3][2]}"]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    common = [texts[0]] * 40 + texts
    got = {(r["id"], r["item"]) for r in benchmark_leaks(documents(spark, common), benchmark).collect()}
    assert got == {(i, 30) for i in range(42)} | {(42, 7), (43, 4), (44, 3)}


def test_pipeline_removes_leaks_by_row(spark, scratch_dir):
    item = " ".join(f"w{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, "clean"), (5, "so " + item), (5, "clean too")], "doc_id long, text string")
    kept = corpus_pipeline.keep_uncontaminated(spark, corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir), scratch_dir)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, "clean"), (5, "clean too")}


def test_quality_on_held_out_documents(spark):
    bad = lambda i: i % 4 == 0
    texts = [" ".join(RNG.choices(WORDS + ["vile"] * 15 * bad(i), k=60)) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(bad(i))) for i in range(200)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    scored = Q.with_site_rates(Q.with_evidence(docs, Q.train_classifiers(docs, labels)), F.col("source"), F.col("lang"))
    assert {r["doc_id"] for r in scored.filter("probability >= 0.5").collect()} == {i for i in range(400) if bad(i)}


def test_words_count_as_evidence_by_their_whole_hashes(spark):
    telling = next(hashed_words(pa.array(["vile"]), NOT_ALPHANUMERIC)).hash
    weights = np.zeros(1 + Q.COUNTED + 1)
    weights[0], weights[-1] = 9, -5
    docs = documents(spark, ["vile vile vile", "calm"])
    bad = lambda h: [r["bad"] for r in Q.with_evidence(docs, [Q.Classifier(h, weights)]).orderBy("doc_id").collect()]
    assert bad(telling)[0] > 0.5 > bad(telling)[1]
    assert len(set(bad(telling ^ np.uint64(1)))) == 1


def test_nearest_vectors_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1010, [0.0] * 24), (1020, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()
    hits = 0
    for q in range(0, 600, 10):
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = [i for i in np.argsort(apart) if i != q][:10]
        own = [r for r in found if r["query"] == q]
        assert len(own) == 10 and all(r["distance"] == pytest.approx(apart[r["id"]]) for r in own)
        hits += len({r["id"] for r in own} & set(best))
    assert hits / 600 >= 0.9 and len(found) == 600
    assert nearest_vectors(table.limit(4), F.col("vec_id") == 0).count() == 3


def test_main_text(spark):
    model = train_chain(list(labelled_pages(TEXTS[8:])))
    held = list(labelled_pages(TEXTS[8:], 100, seed=99))
    right = sum(a == b for page, labels in held for a, b in zip(model.main_blocks(page), labels))
    assert right / sum(len(page) for page, _ in held) > 0.95
    page = ("<html><body><nav><li><a href=x>Home</a><li><a>More</a></nav><div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1>"
            "<p>First <b>bold\n text</b>.<p>Second<script>var a = '</p>'</script> one.</article><section class=comments><p>Nice!</section><footer>&copy; me")
    rows = main_text(spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string"), model).collect()
    assert {r["id"]: r["text"] for r in rows} == {1: "A & B\nFirst bold text.\nSecond one.", 2: ""}
    assert blocks("<p>unclosed <a") and blocks("<!-- x") == []
