"""The trie of shared conversation beginnings, from fingerprints that combine without the texts.

A sequence of turns has a fingerprint that is a polynomial over its turns' digests. Such
fingerprints form a monoid: those of two sequences and the length of the first give that of both in
a row. One scan yields the fingerprint of every beginning of every stored conversation. A
conversation that starts with turns of another and goes on with its own is then described by
subtracting and adding two of them; its text is never put together. Conversations with equal
fingerprints at a depth share a node. Each node checks that its members agree in the stored digest
of their last turn and in their parent, so equal nodes hold equal turns all the way up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orderlane.llm.storage import stored
from orderlane.llm.word_sequences import BASES, batches_by_size
from orderlane.operators.scans import running

EMPTY = bytes(16)
NODE = ["depth", "fingerprint"]
PIECE_IDS = 1 << 16
_BASES = np.array(BASES, np.uint64)
_INVERSES = np.array([pow(b, -1, 1 << 64) for b in BASES], np.uint64)


def power(exponents: np.ndarray) -> np.ndarray:
    """Both bases to the given powers, which may be negative, modulo 2**64."""
    factor = np.where(exponents[:, None] < 0, _INVERSES, _BASES)
    left, result = np.abs(exponents), np.ones_like(factor)
    while left.any():
        result = np.where(left[:, None] & 1, result * factor, result)
        factor, left = factor * factor, left >> 1
    return result


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 2)


def _binary(numbers: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(numbers).view("V16").ravel().tolist(), pa.binary())


@F.arrow_udf(BinaryType())
def _spliced(head: pa.Array, whole: pa.Array, cut: pa.Array, by: pa.Array) -> pa.Array:
    """``head`` followed by what ``whole`` has after ``cut``, moved ``by`` places back."""
    return _binary(_numbers(head) + (_numbers(whole) - _numbers(cut)) * power(np.asarray(by, np.int64)))


def spliced(head: Column | None, whole: Column | None, cut: Column | None, by: Column) -> Column:
    empty = F.lit(EMPTY)
    return _spliced(*[empty if c is None else F.coalesce(c, empty) for c in (head, whole, cut)], by)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation and give the fingerprint up to each, as far as this partition knows."""
    part = TaskContext.get().partitionId()
    last, count, so_far = None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, at = np.asarray(batch.column(0)), np.arange(batch.num_rows)
        new = np.ones(len(conv), bool)
        new[1:], new[0] = conv[1:] != conv[:-1], conv[0] != last
        start = np.maximum.accumulate(np.where(new, at, 0))
        goes_on = np.cumsum(new) == 0
        position = at - start + np.where(goes_on, count, 0)
        sums = np.zeros((len(conv) + 1, 2), np.uint64)
        np.cumsum(_numbers(batch.column(1)) * power(position), axis=0, out=sums[1:])
        prints = sums[1:] - sums[start] + np.where(goes_on[:, None], so_far, np.uint64(0))
        last, count, so_far = conv[-1], position[-1] + 1, prints[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(conv), part, np.int32)), batch.column(0), pa.array(position + 1), _binary(prints), *batch.columns[1:]],
            ["part", "conv_id", "depth", "fingerprint", "turn", "size"])


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``fingerprint``, ``turn`` (digest) and ``size`` (bytes of text) for every stored turn.

    A long conversation may lie in several partitions. The first conversation of each then takes
    over what earlier partitions hold of it, from one row for each partition.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    order = ["conv_id", "order", "turn"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").alias("order"), digest.alias("turn"), F.octet_length(text).cast("long").alias("size"))
    scanned = stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("conv_id", "turn", "size").mapInArrow(
        _scan, "part int, conv_id long, depth long, fingerprint binary, turn binary, size long"), "conversation-beginnings")
    ends = scanned.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "fingerprint")).alias("last"))
    carried, before = [], (None, 0, EMPTY)
    for row in sorted(ends.collect()):
        _, depth, fingerprint = before if before[0] == row["first"] else (None, 0, EMPTY)
        carried.append((row["part"], row["first"], depth, fingerprint))
        before = tuple(row["last"])
        if before[0] == row["first"]:
            own = np.frombuffer(fingerprint, "<u8") + np.frombuffer(before[2], "<u8") * power(np.array([depth]))[0]
            before = (before[0], before[1] + depth, own.tobytes())
    carry = turns.sparkSession.createDataFrame(carried, "part int, conv_id long, passed long, head binary")
    passed = F.coalesce("passed", F.lit(0))
    return scanned.join(F.broadcast(carry), ["part", "conv_id"], "left").select(
        "conv_id", (F.col("depth") + passed).alias("depth"), spliced(F.col("head"), F.col("fingerprint"), None, passed).alias("fingerprint"), "turn", "size")


def memberships(known: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for each conversation and depth, with the node it passes there and that node's parent."""
    ahead = known.withColumnRenamed("conv_id", "base_id")
    heads = branches.join(ahead, "base_id").filter("depth <= head").select("conv_id", *NODE, "turn", "size")
    joints = heads.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("joint"))
    cuts = known.join(branches.select("conv_id", F.col("head").alias("depth")), ["conv_id", "depth"]).select("conv_id", F.col("fingerprint").alias("cut"))
    splices = branches.join(joints, "conv_id", "left").join(cuts, "conv_id", "left").select(
        "conv_id", "head", F.coalesce("joint.depth", F.lit(0)).alias("joint"), F.col("joint.fingerprint").alias("before"), "cut")
    moved = F.col("joint") - F.col("head")
    tails = known.join(splices, "conv_id").filter("depth > head").select(
        "conv_id", (F.col("depth") + moved).alias("depth"),
        spliced(F.col("before"), F.col("fingerprint"), F.col("cut"), moved).alias("fingerprint"), "turn", "size")
    parent = spliced(F.col("fingerprint"), None, F.col("turn"), F.col("depth") - 1)
    roots = branches.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(EMPTY).alias("fingerprint"), F.lit(None).cast("binary").alias("turn"),
                            F.lit(0).cast("long").alias("size"), F.lit(None).cast("binary").alias("parent"))
    return heads.unionByName(tails).withColumn("parent", parent).unionByName(roots)


class PrefixTrie(NamedTuple):
    """``nodes``, and in ``ends`` the node (``depth``, ``fingerprint``) where each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None) -> PrefixTrie:
    """The trie of all beginnings of conversations: what a cache of shared prompts would hold.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``branches`` (``conv_id``,
    ``base_id``, ``head``) lists the conversations once each; the first ``head`` turns of
    ``base_id`` take the place of the first ``head`` turns of its own. Without it, every
    conversation is as stored. Turns go by number, NULL first, ties by content. A null role or text
    is empty, and rows without a conversation take no part. No conversations, no nodes.

    Each node has the smallest ``conv_id`` of its members, ``parent_conv_id`` likewise of its
    parent, ``n_convs``, ``n_children``, and over its subtree ``n_leaves`` and ``saved``, the bytes
    of text that members after the first share. A subtree's sum needs no walk: every node counts
    for its smallest member, each member brings its own sum along, and what the node's smallest
    member counts further up is taken off.
    """
    batches_by_size(turns.sparkSession)
    turns = turns.filter("conv_id IS NOT NULL")
    if branches is None:
        branches = turns.select(F.col("conv_id").cast("long"), F.lit(None).cast("long").alias("base_id"), F.lit(0).cast("long").alias("head")).distinct()
    members = stored(memberships(beginnings(turns), stored(branches, "conversation-branches")), "trie-members")
    nodes = stored(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size"), F.min("parent").alias("parent"),
        ((F.min("turn") != F.max("turn")) | (F.min("parent") != F.max("parent"))).alias("differs")), "trie-nodes")
    if not nodes.filter("differs").isEmpty():
        raise ArithmeticError("different conversations have one fingerprint; other BASES would tell them apart")

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("fingerprint")).agg(F.count("*").alias("n_children"))
    valued = stored(nodes.join(children, NODE, "left").select(
        *NODE, "conv_id", "n_convs", "parent", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("own")), "trie-values")
    brought = stored(valued.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("own").alias("brought")), "trie-sums")
    sums = members.join(brought, "conv_id").groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("brought").alias("brought"))
    above = running(valued.filter("n_convs > 1").select(*NODE, "conv_id", "own"), ["conv_id"], ["depth"], above=(F.sum, "own")).select(*NODE, "above")
    parents = valued.select((F.col("depth") + 1).alias("depth"), F.col("fingerprint").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Only nodes with several members have anything to take off: below a single member nothing is shared.
    saved = F.when(F.col("n_convs") > 1, F.col("brought") - F.coalesce("above", F.lit(0))).otherwise(0)
    trie = valued.join(parents, ["depth", "parent"], "left").join(sums, NODE).join(above, NODE, "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved"))
    return PrefixTrie(trie, members.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
    for (depth, fingerprint), own in groupby(rows, key=lambda row: row[:2]):
        while ids := [row[2] for _, row in zip(range(PIECE_IDS), own)]:
            yield pa.RecordBatch.from_arrays([pa.array([depth]), pa.array([fingerprint]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])],
                                             [*NODE, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
    for (depth, fingerprint), own in groupby(rows, key=lambda row: row[:2]):
        digest = hashlib.sha256(next(own)[3].encode())
        for row in own:
            digest.update(b"," + row[3].encode())
        yield pa.RecordBatch.from_arrays([pa.array([depth]), pa.array([fingerprint]), pa.array([digest.hexdigest()])], [*NODE, "ids_sha256"])


def ending_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined ids that end at each node, in ascending order.

    Ids are sorted and joined over all partitions, in pieces; a node's pieces then pass through one
    digest, so no list of ids is ever whole in memory.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*NODE, "conv_id"]
    pieces = ends.select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        _pieces, "depth long, fingerprint binary, first long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, "depth long, fingerprint binary, ids_sha256 string")
