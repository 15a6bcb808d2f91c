"""Documents packed into training sequences whose mixture of sources follows set proportions.

Each source is a queue of tokens. Windows of many sequences take turns through the queues: a queue
is due its share of all tokens dealt so far, less what it has dealt, so whatever one window or
partition owes is made up in the next and never exceeds a token. What a queue has dealt by the end
of a window is therefore a formula, and each task places its own documents from their positions in
the queues; no task sees more than its own texts.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import accumulate
from math import lcm

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlane.llm.storage import stored
from orderlane.llm.token_transducer import byte_characters
from orderlane.operators.scans import running

#: A source with at least this share of the rows has a queue of its own, kept to its share by the
#: token. The others share one queue, in which each is spread evenly, by the document.
OWN_QUEUE_SHARE = 1 / 1000
WINDOW_SEQUENCES = 256
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Mixture:
    """How many tokens each queue has dealt by the end of each window.

    ``weights`` are the target proportions; by default the queues' sizes, so that every window is a
    small copy of the corpus. When a queue runs out, the others go on in their own proportions;
    queues without a weight come last.
    """

    def __init__(self, sizes: list[int], weights: list[float] | None, length: int, window: int):
        self.sizes, self.length, self.total, self.window = sizes, length, sum(sizes), window * length
        self.windows = -(-self.total // self.window)
        shares = [Fraction(w).limit_denominator(10**6) if w > 0 else Fraction(0) for w in weights or sizes]
        unit = lcm(*(s.denominator for s in shares)) if shares else 1
        targets = [int(s * unit) for s in shares]
        self.phases: list[tuple[int, list[int], list[int], int]] = []
        at, dealt = 0, [0] * len(sizes)
        while sum(dealt) < self.total:
            left = [n - d for n, d in zip(sizes, dealt)]
            rates = [w if n else 0 for w, n in zip(targets, left)]
            rates = rates if any(rates) else left
            whole = sum(rates)
            self.phases.append((at, dealt, rates, whole))
            step = min(-(-n * whole // r) for n, r in zip(left, rates) if r)
            at, dealt = at + step, [min(n, d + step * r // whole) for n, d, r in zip(sizes, dealt, rates)]
        self.starts = [p[0] for p in self.phases]
        full, rest = divmod(self.total, length)
        self.full = full * length
        self.tail = [*accumulate((1 << b for b in range(length.bit_length() - 1, -1, -1) if rest >> b & 1), initial=self.full)]
        self.window_starts = lru_cache(1024)(self._window_starts)

    def dealt(self, queue: int, window: int) -> int:
        """Tokens of ``queue`` dealt before ``window``."""
        if window >= self.windows:
            return self.sizes[queue]
        at, dealt, rates, whole = self.phases[bisect_right(self.starts, window * self.window) - 1]
        return min(self.sizes[queue], dealt[queue] + (window * self.window - at) * rates[queue] // whole)

    def _window_starts(self, window: int) -> list[int]:
        """Where each queue's part of the window starts in the line of all tokens."""
        before = [self.dealt(q, window) for q in range(len(self.sizes))]
        parts = [self.dealt(q, window + 1) - b for q, b in enumerate(before)]
        return [*accumulate(parts[:-1], initial=sum(before))]

    def place(self, queue: int, start: int, stop: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces of the queue's tokens from ``start`` to ``stop``: start, length, sequence, offset there."""
        window = bisect_right(range(self.windows), start, key=lambda k: self.dealt(queue, k)) - 1
        while start < stop:
            end = min(stop, self.dealt(queue, window + 1))
            at = self.window_starts(window)[queue] + start - self.dealt(queue, window)
            while start < end:
                if at < self.full:
                    sequence, offset = divmod(at, self.length)
                    room = self.length - offset
                else:
                    k = bisect_right(self.tail, at) - 1
                    sequence, offset, room = self.full // self.length + k, at - self.tail[k], self.tail[k + 1] - at
                n = min(room, end - start)
                yield start, n, sequence, offset
                start, at = start + n, at + n
            window += 1


@lru_cache(maxsize=4)
def byte_encoding(definition: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE tokenizer, given as the text of its JSON file."""
    spec = json.loads(definition)
    byte = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _queues(rows: DataFrame, weights: dict[str, float] | None) -> dict[str | None, int]:
    """Queue numbers of the sources that have one of their own; 0 is for all others."""
    counts = rows.groupBy("source").count()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    large = {r["source"] for r in counts.filter(F.col("count") >= total * OWN_QUEUE_SHARE).collect()}
    return {s: i + 1 for i, s in enumerate(sorted(large | set(weights or ()), key=lambda s: (s is None, s)))}


def _spread(tokens: DataFrame) -> DataFrame:
    """``part``, ``row`` and place ``behind`` of the documents in the shared queue.

    A document comes where as much of the queue has passed as of its own source, so every stretch
    of the queue holds all its sources in their proportions.
    """
    shared = tokens.filter("queue = 0").select("source", "part", "row", "n")
    sizes = shared.groupBy("source").agg(F.sum("n").alias("size"))
    passed = running(shared, ["source"], ["part", "row"], passed=(F.sum, "n"))
    due = passed.join(sizes, passed["source"].eqNullSafe(sizes["source"])).select(
        ((F.coalesce("passed", F.lit(0)) + F.col("n") / 2) / F.col("size")).alias("due"), "part", "row", "n")
    return running(due, [], ["due", "part", "row"], behind=(F.sum, "n")).select("part", "row", F.coalesce("behind", F.lit(0)).alias("behind"))


def packed_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source", weights: dict[str, float] | None = None, length: int = 1024,
                     end_id: int = 0, window: int = WINDOW_SEQUENCES) -> DataFrame:
    """One row for each piece of a document: where it lies, and its token ids (``ids``, little-endian 32 bit).

    Columns: ``id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``. Every
    text's ids, with ``end_id`` behind them, lie in exactly one piece each. All sequences are full
    but for the last tokens of the corpus, which fill sequences of powers of two; nothing is padded.
    ``weights`` maps sources to target proportions (default: the corpus's own). A null text counts
    as empty and a null source as a source of its own; repeated rows are packed as often as they
    come; an empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
    queues = _queues(rows, weights)
    id_type = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, ends, row = byte_encoding(tokenizer), TaskContext.get().partitionId(), defaultdict(int), 0
        width = np.uint16 if encoding.max_token_value < 1 << 16 else np.uint32
        for batch in batches:
            queue = [queues.get(s, 0) for s in batch.column(1).to_pylist()]
            ids, sizes, starts = [], [], []
            for q, text in zip(queue, batch.column(2)):
                tokens = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all", disallowed_special=())
                ids.append(np.append(tokens, end_id).astype(width).tobytes())
                sizes.append(len(tokens) + 1)
                starts.append(ends[q])
                ends[q] += sizes[-1]
            rows, row = range(row, row + len(queue)), row + len(queue)
            columns = [batch.column(1), pa.array([part] * len(queue), pa.int32()), pa.array(rows, pa.int64()), pa.array(queue, pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "source", "part", "row", "queue", "at", "n", "ids"])

    tokens = stored(rows.mapInArrow(encode, f"id {id_type}, source string, part int, row long, queue int, at long, n long, ids binary"), "token-ids")
    parts = tokens.groupBy("part", "queue").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(parts.select("part", "queue", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("behind")), "queue-offsets")
    sizes = [0] * (len(queues) + 1)
    for q, n in offsets.groupBy("queue").agg(F.sum("n")).collect():
        sizes[q] = n
    shares = None
    if weights:
        named = {i: weights.get(s, 0) for s, i in queues.items()}
        shares = [named.get(q, 0) for q in range(len(sizes))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(sizes, shares, length, window)
        for batch in batches:
            row, pieces, ids = [], [], []
            columns = [batch.column(i).to_pylist() for i in range(1, 5)]
            for i, (queue, at, n, behind) in enumerate(zip(*columns)):
                raw = batch.column(5)[i].as_py()
                own = np.frombuffer(raw, np.uint16 if len(raw) == 2 * n else np.uint32).astype("<u4")
                first = behind + at
                for start, size, sequence, offset in mixture.place(queue, first, first + n):
                    row.append(i)
                    pieces.append((start - first, size, n, sequence, offset))
                    ids.append(own[start - first:start - first + size].tobytes())
            start, size, n, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *map(pa.array, (start, size)), pa.array(ids, pa.binary()), *map(pa.array, (n, sequence, offset))],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    columns = ["id", "queue", "at", "n", "behind", "ids"]
    placed = tokens.join(offsets.drop("n"), ["part", "queue"]).select(*columns)
    if sizes[0]:
        shared = tokens.filter("queue = 0").withColumn("at", F.lit(0).cast("long")).join(_spread(tokens), ["part", "row"])
        placed = placed.filter("queue > 0").unionByName(shared.select(*columns))
    return placed.mapInArrow(place, f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` in the place of their ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
