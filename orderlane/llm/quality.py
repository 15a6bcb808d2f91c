"""Document quality by what a document says and by where it comes from.

Two classifiers, one for junk and one for toxic text, read each whole document. What they find is
summed up by site and by section of a site, where sparse groups are shrunk toward the level above
(empirical Bayes with a beta prior whose strength the spread between groups gives). A document's
final probability combines its own evidence with its section's rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlane.llm.storage import stored
from orderlane.llm.word_hashes import NOT_ALPHANUMERIC, hashed_words, prefix_hashes, text_bytes

#: The classifiers learn from at most this many labelled documents, picked by a hash of their ids.
MOST_LABELLED = 10_000
PREFIXES = (6, 7)
SELECTED = 400
#: A selected word must tell the classes apart at least this well (likelihood ratio statistic).
LEAST_RATIO = 30.0
#: Rarer words cannot reach the least ratio.
LEAST_DOCUMENTS = 5
#: Most other words are told from the selected ones by the first bits of their hashes.
FILTER_BITS = 20
SIGNS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
COUNTED = len(SIGNS) + 2


@dataclass
class Classifier:
    """Weights of the selected word features (by their whole hashes, in order), of the counted signs, and the constant."""

    words: np.ndarray
    weights: np.ndarray

    def features(self, n: int, row: np.ndarray, word: np.ndarray, count: np.ndarray, signs: np.ndarray) -> np.ndarray:
        x = np.zeros((n, len(self.words) + COUNTED + 1))
        at = np.minimum(np.searchsorted(self.words, word), max(len(self.words) - 1, 0))
        own = self.words[at] == word if len(self.words) else np.zeros(len(word), bool)
        np.add.at(x, (row[own], at[own]), count[own])
        x[:, :len(self.words)] = np.log1p(x[:, :len(self.words)])
        x[:, len(self.words):-1], x[:, -1] = signs, 1
        return x


def _signs(column: pa.Array) -> np.ndarray:
    """Per row, the log of how many of each sign, capitals and digits there are in 1000 bytes."""
    offsets, data = text_bytes(column)
    n = len(offsets) - 1
    counts = np.zeros((n, 128))
    for at in range(0, len(data), 1 << 20):
        block = data[at:at + (1 << 20)]
        ascii_at = np.flatnonzero(block < 128)
        doc = np.searchsorted(offsets, ascii_at + at, "right") - 1
        if len(doc):
            low = doc[0]
            part = np.bincount((doc - low) * 128 + block[ascii_at], minlength=(doc[-1] - low + 1) * 128).reshape(-1, 128)
            counts[low:doc[-1] + 1] += part
    found = np.column_stack([counts[:, SIGNS], counts[:, 65:91].sum(1), counts[:, 48:58].sum(1)])
    return np.log1p(found * (1000 / np.maximum(np.diff(offsets), 200))[:, None])


def _word_features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, hashes and counts of all words and word beginnings; of the ``wanted`` ones only, if given."""
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    shift = np.uint64(64 - FILTER_BITS)
    if wanted is not None:
        near = np.zeros(1 << FILTER_BITS, bool)
        near[wanted >> shift] = True
    for words in hashed_words(column, NOT_ALPHANUMERIC):
        for at, h in [(slice(None), words.hash), *(prefix_hashes(words, n) for n in PREFIXES)]:
            doc = words.doc[at]
            if wanted is not None:
                keep = np.flatnonzero(near[h >> shift])
                keep = keep[np.isin(h[keep], wanted)]
                doc, h = doc[keep], h[keep]
            rows.append(doc)
            found.append(h)
    row, word = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (word[1:] != word[:-1])])[:len(row)])
    return row[first], word[first], np.diff(np.append(first, len(row)))


def _telling_words(texts: DataFrame) -> list[np.ndarray]:
    """Hashes of the words that best tell junk, and toxic text, from the rest of the labelled ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, word, _ = _word_features(batch.column(2))
            word, at = np.unique(word, return_inverse=True)
            sums = [np.bincount(at, np.asarray(column)[row], len(word)).astype(np.int64) for column in (batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.bincount(at, minlength=len(word))), *map(pa.array, sums)], ["h", "n", "junk", "toxic"])

    total, *hits = texts.agg(F.count("*"), F.coalesce(F.sum("junk"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    words = texts.select("junk", "toxic", "text").mapInArrow(run, "h long, n long, junk long, toxic long").groupBy("h").agg(
        *(F.sum(c).alias(c) for c in ("n", "junk", "toxic"))).filter(F.col("n") >= LEAST_DOCUMENTS)
    words = stored(words, "labelled-words")
    log = lambda a, b: F.when(a > 0, a * F.log(a / b)).otherwise(0.0)
    found = []
    for name, size in zip(("junk", "toxic"), hits):
        share = F.col("n") / max(total, 1)
        cells = [(F.col(name), size), (F.col("n") - F.col(name), total - size)]
        ratio = 2 * sum(log(seen, share * n) + log(n - seen, (1 - share) * n) for seen, n in cells)
        best = words.select("h", ratio.alias("ratio")).filter(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "h").limit(SELECTED)
        found.append(np.sort(np.array([r["h"] for r in best.collect()], np.int64).view(np.uint64)))
    return found


def _fit(target: np.ndarray, x: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """The weights of a logistic regression, by Newton steps."""
    n, hits = len(target), int(target.sum())
    w = np.zeros(x.shape[1])
    w[-1] = np.log((hits + 0.5) / (n - hits + 0.5))
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    loss = lambda w: np.logaddexp(0, x @ w).sum() - target @ (x @ w) + (penalty * w * w).sum() / 2
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        size, now = 1.0, loss(w)
        while loss(w - size * step) > now and size > 1e-3:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-4:
            break
    return w


def train_classifiers(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[Classifier]:
    """The junk and the toxicity classifier, from labels ``quality`` (1: good) and ``toxic`` (1: toxic).

    A null label counts as good or not toxic. Without labelled documents nothing is rejected.
    """
    picked = labels.select(F.col(id_col).alias("id"), (F.coalesce("quality", F.lit(1)) == 0).cast("int").alias("junk"), (F.coalesce("toxic", F.lit(0)) == 1).cast("int").alias("toxic"))
    picked = picked.filter("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED)
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(picked), "id").select("junk", "toxic", "text"), "labelled-texts")
    selected = _telling_words(texts)
    wanted = np.unique(np.concatenate(selected))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, word, count = _word_features(batch.column(2), wanted)
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            signs = _signs(batch.column(2)).astype(np.float32)
            packed = [[word[i:j].tobytes(), count[i:j].tobytes(), s.tobytes()] for i, j, s in zip(cuts, cuts[1:], signs)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, pa.binary()) for c in (zip(*packed) if packed else ([], [], [])))],
                                             ["junk", "toxic", "words", "counts", "signs"])

    rows = texts.mapInArrow(run, "junk int, toxic int, words binary, counts binary, signs binary").collect()
    word = np.frombuffer(b"".join(r["words"] for r in rows), np.uint64)
    count = np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r["words"]) // 8 for r in rows])
    signs = np.array([np.frombuffer(r["signs"], np.float32) for r in rows]).reshape(len(rows), COUNTED)
    found = []
    for name, words in zip(("junk", "toxic"), selected):
        x = Classifier(words, np.zeros(0)).features(len(rows), row, word, count, signs)
        found.append(Classifier(words, _fit(np.array([r[name] for r in rows], float), x)))
    return found


def with_evidence(docs: DataFrame, classifiers: list[Classifier], text_col: str = "text", name: str = "bad") -> DataFrame:
    """``docs`` with the probability that a document is junk or toxic, by its whole text alone."""

    @F.arrow_udf("double")
    def evidence(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = np.unique(np.concatenate([c.words for c in classifiers]))
        for column in parts:
            row, word, count = _word_features(column, wanted)
            signs, good = _signs(column), np.ones(len(column))
            for c in classifiers:
                good /= 1 + np.exp(np.clip(c.features(len(column), row, word, count, signs) @ c.weights, -30, 30))
            yield pa.array(1 - good)

    return docs.withColumn(name, evidence(F.col(text_col).cast("string")))


def _strength(groups: DataFrame, n: str, bad: str, above: Column) -> float:
    """The beta prior's weight in documents: how little the groups' rates spread beyond chance."""
    rate, n = F.col(bad) / F.col(n), F.col(n)
    spread, chance = groups.agg(
        F.sum(n * (rate - above) ** 2) / F.sum(n), F.sum(above * (1 - above)) / F.sum(n)).first()
    level = groups.agg(F.sum(n * above * (1 - above)) / F.sum(n)).first()[0]
    if spread is None or not level:
        return 1.0
    return float(np.clip(level / max(spread - chance, 1e-9) - 1, 1, 1e6))


def with_site_rates(scored: DataFrame, site: Column, section: Column, name: str = "bad", prefix: str = "") -> DataFrame:
    """``scored`` with ``probability``: its own evidence weighed against its site's and section's rates.

    ``site_rate`` and ``section_rate`` are those of the other documents there, so that no evidence
    counts twice: the only document of a site is judged by its own evidence and the corpus. Null
    sites and sections are groups of their own, repeated rows count as often as they come, and an
    empty table gives an empty result. ``prefix`` sets the three new columns apart from others.
    """
    rows = scored.withColumns({"__site": F.coalesce(site.cast("string"), F.lit("")), "__section": F.coalesce(section.cast("string"), F.lit(""))})
    sections = rows.groupBy("__site", "__section").agg(F.count("*").alias("__n"), F.sum(name).alias("__sum"))
    sites = sections.groupBy("__site").agg(F.sum("__n").alias("__site_n"), F.sum("__sum").alias("__site_sum"))
    n, bad = sites.agg(F.coalesce(F.sum("__site_n"), F.lit(0)), F.coalesce(F.sum("__site_sum"), F.lit(0.0))).first()
    overall = (bad + 0.5) / (n + 1)

    def shrunk(n: str, bad: str, above: Column, strength: float, less: Column | int = 0, own: Column | float = 0.0) -> Column:
        return F.greatest(F.col(bad) - own + strength * above, F.lit(1e-12)) / (F.col(n) - less + strength)

    site_strength = _strength(sites, "__site_n", "__site_sum", F.lit(overall))
    # As a table of known size, the sums can travel to the documents instead of the other way round.
    sections = stored(sections.join(sites, "__site"), "section-sums")
    strength = _strength(sections, "__n", "__sum", shrunk("__site_n", "__site_sum", F.lit(overall), site_strength))
    odds = lambda p: F.log(p / (1 - p))
    own = F.least(F.greatest(F.col(name), F.lit(1e-9)), F.lit(1 - 1e-9))
    others = rows.join(sections, ["__site", "__section"])
    others = others.withColumn(f"{prefix}site_rate", shrunk("__site_n", "__site_sum", F.lit(overall), site_strength, 1, F.col(name)))
    others = others.withColumn(f"{prefix}section_rate", shrunk("__n", "__sum", F.col(f"{prefix}site_rate"), strength, 1, F.col(name)))
    rate = F.least(F.col(f"{prefix}section_rate"), F.lit(1 - 1e-9))
    total = odds(own) + odds(rate) - float(np.log(overall / (1 - overall)))
    return others.withColumn(f"{prefix}probability", 1 / (1 + F.exp(-total))).drop("__site", "__section", "__n", "__sum", "__site_n", "__site_sum")
