"""Token counts by a finite-state transducer compiled from a BPE tokenizer.

The tokenizer splits text into words and merges each word's bytes by rank. Reading a word from left
to right, what later bytes can still change is finite: where a token could still begin, the token
that ends there, and how many tokens the word has up to there. That is a state. A transition on
a byte leads to the next state and carries the change in the number of tokens; the word's last byte
leads back to the start. Transitions are compiled when a text first needs them.

Texts are read in equal chunks, all at once, a byte of each at a time. Whatever state a chunk is
entered in, the first word break leads to the start state, so a chunk's map of states is a constant
behind that break; the heads before it then run from the state in which the chunk before ended.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, UNKNOWN = 0, 1
CHUNK = 256
BLOCK_BYTES = 1 << 21
MOST_STATES = 250_000
#: A cell holds the next state and the change in tokens, shifted to be positive.
SHIFT, ZERO = 6, 32
#: The parts that are not letters: contractions, single digits, runs of other signs.
CONTROLS = re.compile("[\x1c-\x1f]")
SIGNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Transducer:
    """The compiled part of a tokenizer given as the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        end = model.get("end_of_word_suffix")
        kinds = [p["type"] for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if model["type"] != "BPE" or not end or kinds != ["Split", "ByteLevel"]:
            raise ValueError("expected a byte-level BPE tokenizer with word ends")
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        byte = {c: b for b, c in enumerate(byte_characters())}

        def symbols(piece: str) -> tuple[bytes, bool]:
            last = piece.endswith(end)
            return bytes(byte[c] for c in (piece[:-len(end)] if last else piece)), last

        pieces = {symbols(p) for p in model["vocab"] if p in byte or p.removesuffix(end) in byte}
        self.ranks = {}
        for rank, pair in enumerate(model["merges"]):
            (a, _), (b, last) = map(symbols, pair if isinstance(pair, list) else pair.split(" "))
            self.ranks[a, b, last] = rank
            pieces.add((a + b, last))
        self.tokens = pieces
        self.open = {t[:k] for t, _ in pieces for k in range(len(t))}
        self.reset()

    def reset(self) -> None:
        """Forget all states; they are compiled anew as needed."""
        self.states = [((b"", None, 0),), None]
        self.numbers = {self.states[0]: START}
        self.column = np.full(512, -1, np.int64)
        self.symbol: list[int] = []
        self.cells = np.full((4096, 128), -1, np.int32)

    @lru_cache(maxsize=1 << 18)
    def _apart(self, left: bytes, right: bytes, last: bool) -> bool:
        """Whether the merges leave ``left`` and ``right`` as two tokens."""
        parts = [bytes([b]) for b in left + right]
        while len(parts) > 1:
            ranked = [(self.ranks.get((a, b, last and i == len(parts) - 2), len(self.ranks)), i)
                      for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == [left, right]

    def _step(self, state: int, symbol: int) -> int:
        """Compile one transition. A symbol is a byte, plus 256 if it ends its word."""
        if state == UNKNOWN:
            return (START if symbol >= 256 else UNKNOWN) << SHIFT | ZERO
        places, byte, last = self.states[state], bytes([symbol & 255]), symbol >= 256
        for tail, token, count in places:  # the longest first
            new = tail + byte
            if (new, last) in self.tokens and (token is None or self._apart(token, new, last)):
                change = count + 1
                break
        else:
            raise ValueError(f"no token for byte {symbol & 255}")
        if last:
            return START << SHIFT | change + ZERO
        reached = tuple((t + byte, token, c - change) for t, token, c in places if t + byte in self.open) + ((b"", new, 0),)
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        return number << SHIFT | change + ZERO

    def _columns(self, symbols: np.ndarray) -> np.ndarray:
        for s in np.flatnonzero(np.bincount(symbols, minlength=512)):
            if self.column[s] < 0:
                self.column[s] = len(self.symbol)
                self.symbol.append(int(s))
        missing = len(self.symbol) - self.cells.shape[1]
        if missing > 0:
            self.cells = np.pad(self.cells, ((0, 0), (0, -(-missing // 128) * 128)), constant_values=-1)
        return self.column[symbols]

    def _next(self, state: np.ndarray, column: np.ndarray) -> np.ndarray:
        at = state * self.cells.shape[1] + column
        found = self.cells.ravel().take(at)
        if found.size and found.min() < 0:
            for cell in np.unique(at[found < 0]).tolist():
                row, col = divmod(cell, self.cells.shape[1])
                self.cells[row, col] = self._step(row, self.symbol[col])
                if len(self.states) > len(self.cells):
                    self.cells = np.pad(self.cells, ((0, len(self.cells) // 4), (0, 0)), constant_values=-1)
            found = self.cells.ravel().take(at)
        return found

    def changes(self, line: np.ndarray) -> np.ndarray:
        """For each byte of ``line``, words parted by spaces, how much it changes the number of tokens."""
        if len(self.states) > MOST_STATES:
            self.reset()
        word = line != 0x20
        lanes = -(-len(line) // CHUNK)
        symbols = np.full(lanes * CHUNK, 0x20 + 256, np.int64)
        symbols[:len(line)] = line
        symbols[:len(line)][np.append(~word[1:], True) & word] += 256
        gap = np.ones(lanes * CHUNK, bool)
        gap[:len(line)] = ~word
        symbols[gap] = 0x20
        columns = np.ascontiguousarray(self._columns(symbols).reshape(lanes, CHUNK).T)
        breaks = np.ascontiguousarray((gap | (symbols >= 256)).reshape(lanes, CHUNK).T)
        gap = np.ascontiguousarray(gap.reshape(lanes, CHUNK).T)
        change = np.zeros((CHUNK, lanes), np.int8)

        def run(step: int, state: np.ndarray, lane: slice | np.ndarray) -> np.ndarray:
            live = ~gap[step, lane]
            found = np.full(len(state), START << SHIFT | ZERO, np.int32)
            found[live] = self._next(state[live], columns[step, lane][live])
            change[step, lane] = (found & (1 << SHIFT) - 1) - ZERO
            return found >> SHIFT

        head = np.where(breaks.any(0), breaks.argmax(0) + 1, CHUNK)
        leaves = np.full(lanes, UNKNOWN)
        for step in range(CHUNK):
            leaves = run(step, leaves, slice(None))
        enters = np.full(lanes, UNKNOWN)
        enters[0] = START
        waiting = np.arange(lanes)
        while len(waiting):
            enters[1:] = leaves[:-1]
            ready = enters[waiting] != UNKNOWN
            lane, waiting = waiting[ready], waiting[~ready]
            lane = lane[np.argsort(-head[lane], kind="stable")]
            state, length = enters[lane], head[lane]
            for step in range(int(length[0])):
                n = int(np.searchsorted(-length, -step))
                state[:n] = run(step, state[:n], lane[:n])
            whole = length == CHUNK
            open_end = whole & ~breaks[CHUNK - 1, lane]
            leaves[lane[open_end]] = state[open_end]
        return change.T.reshape(-1)[:len(line)]


def _words(text: str) -> bytes:
    """The text's words as the tokenizer splits them, lower-cased and parted by single spaces or more."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = SIGNS.sub(r" \g<0> ", text.lower())
    # str.split also parts words at four control characters, which are signs here.
    return " ".join(regex.split(r"\s+", text) if CONTROLS.search(text) else text.split()).strip(" ").encode()


def _count(machine: Transducer, texts: list[str | None]) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    lines: list[bytes] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        line = np.frombuffer(b" ".join(lines), np.uint8)
        if len(line):
            ends = np.cumsum([len(x) + 1 for x in lines]) - 1
            total = np.concatenate([[0], np.cumsum(machine.changes(line), dtype=np.int64)])
            np.add.at(counts, owners, np.diff(total[ends], prepend=0))
        lines.clear()
        owners.clear()

    for i, text in enumerate(texts):
        parts = [text or ""]
        if machine.special and "<|" in parts[0]:
            parts = machine.special.split(parts[0])
            counts[i] += len(parts) - 1
        for part in parts:
            lines.append(_words(part))
            owners.append(i)
            size += len(lines[-1]) + 1
        if size >= BLOCK_BYTES:
            flush()
            size = 0
    flush()
    return counts


_machines: dict[int, Transducer] = {}


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; ``tokenizer`` is the text of the tokenizer's JSON file.

    Counts agree with the tokenizer's own library, special tokens' strings within a text included
    and none added. A null text counts as empty: no bytes, no tokens. Repeated rows, null ids and
    other columns are kept as they come; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer)
        if key not in _machines:
            _machines[key] = Transducer(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(_count(_machines[key], batch.column(2).to_pylist()))], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
