"""Documents packed into training sequences of bounded length by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of
the squared lengths of its pieces when no piece attends to another. A piece goes to the open
sequence it suits best among those with room in all three; only if there is none, a new
sequence is opened.

What a piece needs follows from its length, so pieces of one length are interchangeable, and
so are sequences with the same room left. The plan is therefore made from the number of
pieces of each length, never from the pieces: it is a list of runs, and one run places many
pieces at once. Its size depends on the longest allowed length and not on the corpus. Pieces
are then put into the order the plan was made for, and each finds its run by its position.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.encoding import word_encoder
from loglens.llm.storage import Workspace
from loglens.llm.words import slices

#: The low bits of monotonically_increasing_id count the rows of a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold. Without limits on ``documents`` and ``attention`` only the
    tokens bind. A limit on ``attention`` matters below the square of ``tokens``, so for
    sequences that are longer than the longest piece."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.tokens if self.documents is None else self.documents,
                         self.tokens**2 if self.attention is None else self.attention], np.int64)


@dataclass(frozen=True)
class Plan:
    """Runs of pieces, longest pieces first. Run i starts with piece ``first[i]`` and fills
    sequences ``sequence[i]``, ``sequence[i] + 1``, ... with ``copies[i]`` pieces each, the
    first of them at ``offset[i]``."""

    first: np.ndarray
    sequence: np.ndarray
    copies: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, position: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces at ``position`` in the order of the plan."""
        run = np.searchsorted(self.first, position, "right") - 1
        sequence, copy = np.divmod(position - self.first[run], self.copies[run])
        return self.sequence[run] + sequence, self.offset[run] + copy * length


def plan_sequences(n_pieces: Mapping[int, int], capacity: Capacity = Capacity(), score: str = "norm") -> Plan:
    """Vector best-fit of ``n_pieces`` (number of pieces by length), longest first.

    ``score`` chooses among the sequences with room: ``norm`` the one with the smallest
    weighted norm of what is left after placing the piece, ``dot`` the one whose room has the
    largest weighted dot product with the piece. Each dimension counts as a share of its
    capacity, weighted by how much of it all pieces together need. Equal scores go to the
    sequence opened first.
    """
    full = capacity.room()
    lengths = sorted((k for k, n in n_pieces.items() if n > 0), reverse=True)
    need = {k: np.array([k, 1, k * k], np.int64) for k in lengths}
    if lengths and (lengths[-1] < 1 or (need[lengths[0]] > full).any()):
        raise ValueError(f"pieces of {lengths[-1]} to {lengths[0]} tokens do not fit into an empty sequence: {capacity}")
    weight = sum((n_pieces[k] * (need[k] / full) for k in lengths), np.zeros(3))
    weight /= max(weight.max(), 1e-300)

    # Sequences with the same room form a group: the room, its first sequence, and how many.
    room, group, n_groups = np.zeros((1024, 3), np.int64), np.zeros((1024, 2), np.int64), 0
    runs, n_sequences, placed = [], 0, 0

    def add(left: np.ndarray, first: int, n: int) -> None:
        nonlocal room, group, n_groups
        if n == 0 or left.min() < 1 or left[0] < lengths[-1]:
            return
        if n_groups == len(room):
            keep = np.flatnonzero(group[:, 1] > 0)
            n_groups = len(keep)
            grown = np.zeros((2 * max(n_groups, 512), 3), np.int64)
            grown[:n_groups] = room[keep]
            numbers = np.zeros((len(grown), 2), np.int64)
            numbers[:n_groups] = group[keep]
            room, group = grown, numbers
        room[n_groups], group[n_groups] = left, (first, n)
        n_groups += 1

    for length in lengths:
        piece, waiting = need[length], n_pieces[length]
        while waiting:
            fits = np.flatnonzero((room[:n_groups] >= piece).all(axis=1) & (group[:n_groups, 1] > 0))
            if len(fits):
                open_room = room[fits] / full
                if score == "norm":
                    value = -((open_room - piece / full) ** 2 @ weight)
                else:
                    value = open_room @ (weight * piece / full)
                best = fits[np.lexsort((group[fits, 0], -value))[0]]
                left, (first, available) = room[best].copy(), group[best].tolist()
                group[best, 1] = 0
            else:
                left, first, available = full, n_sequences, -1
            copies = min(int((left // piece).min()), waiting)
            filled = waiting // copies if available < 0 else min(waiting // copies, available)
            if available < 0:
                available = filled
                n_sequences += filled
            runs.append((placed, first, copies, int(full[0] - left[0])))
            placed += filled * copies
            waiting -= filled * copies
            add(left - copies * piece, first, filled)
            add(left, first + filled, available - filled)
    table = np.array(runs, np.int64).reshape(-1, 4)
    return Plan(table[:, 0], table[:, 1], table[:, 2], table[:, 3], n_sequences)


def cut_documents(docs: DataFrame, tokenizer_json: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), add ``end_id``, and cut what is longer
    than ``max_tokens`` into pieces of that length, the last one shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids``, little-endian unsigned 32-bit integers. A null, empty or blank
    text has the end id only. Rows that repeat a doc_id are cut each on its own; other
    columns are ignored. ``tokenizer_json`` is the content of a tokenizer file.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(sent.value)
        for batch in batches:
            for part in slices(batch, max_bytes=8 << 20):
                ids, at = encoder.encode(part.column("text"))
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at += np.arange(len(at))
                n_pieces = -(-np.diff(at) // max_tokens)
                doc = np.repeat(np.arange(len(n_pieces)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                start = piece * max_tokens
                first = at[doc] + start
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(np.diff(first, append=at[-1])), pa.Array.from_buffers(pa.binary(), len(doc), [
                         None, pa.py_buffer((4 * np.append(first, at[-1])).astype(np.int32)), pa.py_buffer(ids)])],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), score: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset`` (tokens of the sequence before
    the piece). Every ``length`` must be filled and fit an empty sequence; all other columns are
    kept, whatever they hold, and equal rows are separate pieces. An empty table stays empty.

    Rows are sorted by length, so carry few columns and join large ones to the result.
    """
    kept = pieces.columns
    if taken := {"sequence_id", "offset", "_row"}.intersection(kept):
        raise ValueError(f"pieces must not have columns named {sorted(taken)}")
    work = Workspace(pieces.sparkSession, "packing")
    pieces = work.store(pieces, "pieces")
    # One row per length and one per partition come to the driver, whatever the number of pieces.
    plan = plan_sequences({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity, score)
    ties = [c for c in ("doc_id", "piece", "start") if c in kept]
    ordered = work.store(pieces.orderBy(F.desc("length"), *ties).withColumn("_row", F.monotonically_increasing_id()),
                         "ordered")
    sizes = ordered.groupBy(F.shiftright("_row", _ROW_BITS).alias("part")).count().orderBy("part").collect()
    parts = np.array([r["part"] for r in sizes], np.int64)
    before = np.cumsum([0, *(r["count"] for r in sizes)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, length = (batch.column(c).to_numpy() for c in ("_row", "length"))
            position = before[np.searchsorted(parts, row >> _ROW_BITS)] + (row & (1 << _ROW_BITS) - 1)
            sequence, offset = plan.place(position, length)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ordered.mapInArrow(run, schema)


def join_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids`` in order, and ``doc_ids`` and ``lengths`` of the pieces
    in it, from packed pieces with their ids. A sequence is bounded, so its rows fit one task."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.col("p.doc_id").alias("doc_ids"), F.col("p.length").alias("lengths"),
        F.aggregate("p.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids"))
