"""A hashed maximum-entropy language model of the corpus, trained and applied as Spark jobs.

Every token belongs to a unit: frequent words and the end mark are units of their own, all others
share a unit with words that end alike. The model predicts the unit from hashed features of the
units before it (the last, the one before it, and the pair), as a softmax over classes times a
softmax over the class's members. Within a shared unit a word has its smoothed share of the
training tokens, with one share left for unseen words, so the probabilities of all texts add up.

Word counts cover all training texts. Counts of frequent words travel with the tasks (at most
``COMMON`` words); all other tokens meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlane.llm.storage import stored
from orderlane.llm.word_hashes import LOWER, hashed_words

COMMON = 65_536
CLASSES = MEMBERS = 32
UNITS = CLASSES * MEMBERS
ENDINGS = 256
END = UNITS - ENDINGS - 1
WORDS = END
PAIRS = 4096
CONTEXT_ROWS = 2 * UNITS + PAIRS
MEMBER_ROWS = 2 * CLASSES * CLASSES
ANCHORS = 64
CHUNK = 8192
COUNT_CHUNK = 1 << 22
#: Stands for the end mark among word hashes.
END_HASH = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Counts:
    """Token counts of the training texts: the frequent words', and totals."""

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    tokens: int
    distinct: int
    ending_log: np.ndarray

    @property
    def base_log(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))


@dataclass
class Model:
    """Weights of the class softmax and of the member softmax; ``place`` is each unit's class and member."""

    place: np.ndarray
    context: np.ndarray
    bias: np.ndarray
    member: np.ndarray
    member_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.bias, self.member, self.member_bias]


def _endings(words) -> np.ndarray:
    last = LOWER[words.data[words.end - 1]].astype(np.int64)
    before = np.where(words.end - words.start > 1, LOWER[words.data[np.maximum(words.end - 2, 0)]], 0)
    return (last * 7 + before) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """``h``, ``ending``, ``c`` of every distinct token in the column ``text``, the end mark among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = ends = 0

        def summed() -> pa.RecordBatch:
            h, ending = (np.concatenate(x) for x in zip(*held))
            h, first, c = np.unique(h, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(h.view(np.int64)), pa.array(ending[first].astype(np.int32)), pa.array(c)], ["h", "ending", "c"])

        for batch in batches:
            ends += batch.num_rows
            for words in hashed_words(batch.column(0)):
                held.append((words.hash, _endings(words).astype(np.uint8)))
                size += len(words.hash)
                if size >= COUNT_CHUNK:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()
        if ends:
            yield pa.RecordBatch.from_arrays(
                [pa.array([END_HASH.astype(np.int64)]), pa.array([-1], pa.int32()), pa.array([ends], pa.int64())], ["h", "ending", "c"])

    return texts.select("text").mapInArrow(run, "h long, ending int, c long").groupBy("h").agg(
        F.min("ending").alias("ending"), F.sum("c").alias("c"))


def gathered_counts(counts: DataFrame) -> Counts:
    """What the tasks need of the counts: a bounded number of frequent words, and sums."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = stored(counts.filter("ending >= 0").orderBy(F.desc("c"), "h").limit(COMMON).select("h", "ending", "c"), "common-words").toPandas()
    h, c, ending = top["h"].to_numpy(np.int64).view(np.uint64), top["c"].to_numpy(np.int64), top["ending"].to_numpy(np.int64)
    units = np.where(np.arange(len(h)) < WORDS, np.arange(len(h)), END + 1 + ending)
    shared, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.filter("ending >= 0").groupBy("ending").agg(F.sum("c"), F.count("*")).collect():
        shared[row[0]], kinds[row[0]] = row[1], row[2]
    np.subtract.at(shared, ending[:WORDS], c[:WORDS])
    np.subtract.at(kinds, ending[:WORDS], 1)
    order = np.argsort(h)
    return Counts(h[order], c[order], units[order], int(tokens), int(distinct), np.log10(shared + 0.5 * (kinds + 1)))


ENCODED = ("n_tokens long, n_known long, word_log double, shared_log double, units binary, rare array<long>")


def encoded(texts: DataFrame, counts: Counts, carried: StructType) -> DataFrame:
    """Each text (column ``text``, the last) as unit numbers, with what its frequent words add to the scores.

    ``rare`` has the hashes of all other words, whose counts a join finds.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.fields) + ", " + ENCODED
    table = np.append(counts.hashes, np.uint64(2**64 - 1)) if len(counts.hashes) else np.array([2**64 - 1], np.uint64)
    units = np.append(counts.units, 0)
    logs = np.append(np.log10(counts.counts + 0.5), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            parts = []
            for words in hashed_words(batch.column(batch.num_columns - 1)):
                at = np.searchsorted(table, words.hash)
                common = table[at] == words.hash
                common &= at < len(counts.hashes)
                unit = np.where(common, units[at], END + 1 + _endings(words)).astype(np.uint16)
                parts.append((words.doc.astype(np.int32), unit, np.where(common, logs[at], 0), ~common, words.hash[~common]))
            doc, unit, log, rare, hashes = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, t) for t in (int, np.uint16, float, bool, np.uint64))
            size = np.bincount(doc, minlength=n)
            marks = np.cumsum(size)
            line = np.insert(unit, marks, END)
            offsets = np.concatenate([[0], marks + np.arange(1, n + 1)]) * 2
            own = unit < END
            add = lambda mask: np.bincount(doc[mask], log[mask], minlength=n).astype(float)
            unseen = np.concatenate([[0], np.cumsum(np.bincount(doc[rare], minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(size + 1), pa.array(np.bincount(doc[~rare], minlength=n)),
                 pa.array(add(own)), pa.array(add(~own)),
                 pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(line)]),
                 pa.ListArray.from_arrays(pa.array(unseen), pa.array(hashes.view(np.int64)))],
                [*batch.schema.names[:-1], "n_tokens", "n_known", "word_log", "shared_log", "units", "rare"])

    return texts.mapInArrow(run, schema)


def _contexts(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Units of a binary column with the two before each (the end mark before a text), and their rows, in pieces."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64) // 2
    line = np.frombuffer(column.buffers()[2], np.uint16)[offsets[0]:offsets[-1]].astype(np.int32)
    starts = offsets[:-1] - offsets[0]
    doc = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    last, before = np.full(len(line), END, np.int32), np.full(len(line), END, np.int32)
    last[1:], before[2:] = line[:-1], line[:-2]
    last[starts] = before[starts] = END
    before[np.minimum(starts + 1, len(line) - 1)] = END
    for at in range(0, len(line), CHUNK):
        yield tuple(x[at:at + CHUNK] for x in (line, last, before, doc))


def _rows(model: Model, unit, last, before) -> tuple[np.ndarray, ...]:
    """Class, member, and the weight rows that the features hash to."""
    here, one, two = model.place[unit], model.place[last], model.place[before]
    own, member = here // MEMBERS, here % MEMBERS
    pair = (one.astype(np.int64) * 40503 + two * 9973) % PAIRS
    return own, member, np.stack([one, UNITS + two, 2 * UNITS + pair]), np.stack(
        [one // MEMBERS * CLASSES + own, CLASSES * CLASSES + two // MEMBERS * CLASSES + own])


def _softmax(scores: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities, and the target's natural log."""
    scores -= scores.max(1, keepdims=True)
    hit = scores[np.arange(len(target)), target]
    np.exp(scores, out=scores)
    total = scores.sum(1)
    scores /= total[:, None]
    return scores, hit - np.log(total)


def _predict(model: Model, unit, last, before):
    own, member, context, inner = _rows(model, unit, last, before)
    classes, a = _softmax(model.context[context[0]] + model.context[context[1]] + model.context[context[2]] + model.bias, own)
    members, b = _softmax(model.member[inner[0]] + model.member[inner[1]] + model.member_bias[own], member)
    return own, member, context, inner, classes, members, a + b


def _gradient(rows: np.ndarray, slope: np.ndarray, n: int) -> np.ndarray:
    wide = slope.shape[1]
    cells = (rows[:, None] * wide + np.arange(wide)).ravel()
    return np.bincount(cells, slope.ravel(), minlength=n * wide).reshape(n, wide).astype(np.float32)


def _train_part(model: Model, columns: Iterator[pa.Array], rate: float) -> tuple[int, list[np.ndarray]]:
    """One pass of adaptive gradient updates over a task's texts: the tokens seen and the weights reached."""
    model = replace(model, context=model.context.copy(), bias=model.bias.copy(), member=model.member.copy(), member_bias=model.member_bias.copy())
    squares = [np.full_like(w, 1e-3) for w in model.arrays()]
    seen = 0
    for column in columns:
        for unit, last, before, _ in _contexts(column):
            own, member, context, inner, classes, members, _ = _predict(model, unit, last, before)
            every = np.arange(len(unit))
            classes[every, own] -= 1
            members[every, member] -= 1
            slopes = [sum(_gradient(r, classes, CONTEXT_ROWS) for r in context), classes.sum(0),
                      sum(_gradient(r, members, MEMBER_ROWS) for r in inner), _gradient(own, members, CLASSES)]
            for weight, square, slope in zip(model.arrays(), squares, slopes):
                slope = slope / len(unit)
                square += slope * slope
                weight -= rate * slope / np.sqrt(square)
            seen += len(unit)
    return seen, model.arrays()


def _start(texts: DataFrame) -> Model:
    """Classes of units that keep the same company, and weights that give each unit its share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(UNITS * (ANCHORS + 1), np.int64)
        for batch in batches:
            for unit, last, _, _ in _contexts(batch.column(0)) if batch.num_rows else ():
                table += np.bincount(unit * (ANCHORS + 1) + np.minimum(last, ANCHORS), minlength=len(table))
        cell = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(table[cell])], ["cell", "c"])

    table = np.zeros(UNITS * (ANCHORS + 1))
    for cell, c in texts.select("units").mapInArrow(run, "cell long, c long").groupBy("cell").agg(F.sum("c")).collect():
        table[cell] = c
    table = table.reshape(UNITS, -1)
    total = table.sum(1)
    company = np.sqrt((table + table.sum(0) / max(table.sum(), 1) + 1e-9) / (total + 1)[:, None])
    groups = [np.arange(UNITS)]
    while len(groups) < CLASSES:
        halves = []
        for group in groups:
            part = company[group] - company[group].mean(0)
            main = np.linalg.svd(part, full_matrices=False)[2][0]
            order = group[np.argsort(part @ main, kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        groups = halves
    place = np.empty(UNITS, np.int32)
    place[np.concatenate(groups)] = np.arange(UNITS)
    share = np.zeros(UNITS)
    share[place] = total + 0.1
    share = share.reshape(CLASSES, MEMBERS)
    zero = lambda n, wide: np.zeros((n, wide), np.float32)
    return Model(place, zero(CONTEXT_ROWS, CLASSES), np.log(share.sum(1) / share.sum()).astype(np.float32),
                 zero(MEMBER_ROWS, MEMBERS), np.log(share / share.sum(1, keepdims=True)).astype(np.float32))


def trained(texts: DataFrame, rounds: int = 3, rate: float = 0.05) -> Model:
    """Train on ``units`` of all rows, each in one of ``rounds`` rounds by its ``row``.

    In a round every task starts from the same weights and updates them over its own texts; the
    weights reached are averaged by tokens, in a tree of tasks, and start the next round.
    """
    model = _start(texts)
    for k in range(rounds):
        start = model

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, weights = _train_part(start, (b.column(0) for b in batches if b.num_rows), rate / (k + 1))
            if seen:
                flat = np.concatenate([w.ravel() for w in weights]) * seen
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([flat.astype(np.float32).tobytes()])], ["seen", "weights"])

        part = texts.filter(F.pmod(F.xxhash64("row"), F.lit(rounds)) == k).select("units")
        sums = part.mapInArrow(run, "seen long, weights binary").rdd.map(lambda r: (r[0], np.frombuffer(r[1], np.float32).astype(np.float64)))
        add = lambda a, b: (a[0] + b[0], a[1] + b[1])
        seen, flat = sums.treeAggregate((0, 0.0), add, add, depth=3)
        if not seen:
            continue
        cuts = np.cumsum([w.size for w in start.arrays()])[:-1]
        weights = [w.reshape(old.shape).astype(np.float32) for w, old in zip(np.split(flat / seen, cuts), start.arrays())]
        model = Model(start.place, *weights)
    return model


def _unit_scores(texts: DataFrame, model: Model, counts: Counts) -> DataFrame:
    shared = np.zeros(UNITS)
    shared[END + 1:] = counts.ending_log

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for unit, last, before, doc in _contexts(batch.column(1)) if batch.num_rows else ():
                log = _predict(model, unit, last, before)[-1] / np.log(10) - shared[unit]
                score += np.bincount(doc, log, minlength=len(score))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["row", "unit_log"])

    return texts.select("row", "units").mapInArrow(run, "row long, unit_log double")


def language_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``held_out`` is not true.

    Returns ``id``, ``held_out``, ``n_tokens`` (words and one end mark), ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (log10 probability by smoothed word shares) and
    ``score`` (log10 probability by the model). A null text counts as empty: an end mark alone.
    Repeated rows, null ids and other columns do no harm; without training texts every word counts
    as unseen; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    table = stored(word_counts(rows.filter("NOT held_out")), "word-counts")
    counts = gathered_counts(table)
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "id", "held_out", "text")
    texts = stored(encoded(rows, counts, StructType(rows.schema.fields[:-1])), "encoded-texts")
    model = trained(texts.filter("NOT held_out"))
    ends = table.filter("ending = -1").agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    rare = texts.select("row", F.explode("rare").alias("h")).join(table.select("h", "c"), "h", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_log"), F.count("c").alias("rare_known"))
    nothing = lambda name: F.coalesce(name, F.lit(0))
    end_log = float(np.log10(ends + 0.5))
    shared_log = F.col("shared_log") + nothing("rare_log")
    return texts.drop("units", "rare").join(_unit_scores(texts, model, counts), "row").join(rare, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + nothing("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("word_log") + shared_log + end_log - F.col("n_tokens") * counts.base_log).alias("base_score"),
        (F.col("unit_log") + shared_log).alias("score"))
