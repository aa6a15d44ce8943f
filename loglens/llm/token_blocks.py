"""Token ids of a corpus in a compact block format with random access.

Documents are stored in the order of their ids. Tasks encode them and pack about
``BLOCK_TOKENS`` ids at a time by Re-Pair: frequent pairs of neighbouring symbols become
new symbols, again and again. A block is one row of a Parquet table:

- ``shard``, ``block``: its place in the order of all blocks;
- ``doc_ids``, ``n_tokens``, ``n_symbols``: for each document its id, its number of ids
  and of packed symbols, so that a document can be unpacked alone;
- ``first_rule``: symbols from this number on are rules;
- ``rules``: the two symbols each rule stands for, as little-endian 32-bit integers;
- ``lengths``: the number of ids each rule unpacks to, so that a position inside a
  document is found without unpacking what stands before it;
- ``symbols``, ``width``: the packed ids as little-endian integers of ``width`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.encoding import word_encoder
from loglens.llm.words import slices

BLOCK_TOKENS = 1 << 20
LEAST_PAIRS = 16

BLOCKS = ("shard int, block int, doc_ids array<long>, n_tokens array<int>, n_symbols array<int>, first_rule long, "
          "rules binary, lengths binary, width int, symbols binary")


def pack(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: ``rules`` (two symbols each), the packed symbols, and how many of them
    each document has. ``ends`` marks every document's last id; no pair crosses it.

    Each round replaces all pairs that occur ``LEAST_PAIRS`` times, from left to right, until
    there is none. A pair that was not frequent can't become so, and no frequent one is left
    over, so later rounds only count the pairs next to a symbol of the round before.
    """
    symbols, last, rules = ids.astype(np.uint32), ends.copy(), [np.zeros((0, 2), np.uint32)]
    newest, n_rules = 0, 0
    while True:
        is_new = symbols >= newest
        at = np.flatnonzero((is_new[:-1] | is_new[1:]) & ~last[:-1])
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        ordered = np.sort(pairs)
        # Equal pairs are neighbours now: a frequent one equals that LEAST_PAIRS - 1 places on.
        often = ordered[:max(len(ordered) - LEAST_PAIRS + 1, 0)]
        chosen = often[often == ordered[LEAST_PAIRS - 1:]]
        if len(chosen) == 0:
            break
        chosen = chosen[np.concatenate(([True], chosen[1:] != chosen[:-1]))]
        place, same = _find(chosen, pairs)
        at, place = at[same], place[same]
        # Of chosen pairs that overlap, every other one is replaced.
        runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        every_other = np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at))) & 1 == 0
        at, place = at[every_other], place[every_other]
        newest = first_rule + n_rules
        symbols[at] = newest + place
        last[at] = last[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
        rules.append(np.stack((chosen >> np.uint64(32), chosen & np.uint64(2**32 - 1)), axis=1).astype(np.uint32))
        n_rules += len(chosen)
    return np.concatenate(rules), symbols, np.diff(np.flatnonzero(last), prepend=-1)


def _find(chosen: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``pairs`` its place in the sorted ``chosen``, and whether it is there at all.

    A table of hashes answers for nearly all; pairs whose slot several of ``chosen`` share are
    searched for.
    """
    slot = lambda x: (x * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
    table, own, wanted = np.zeros(1 << 20, np.int32), slot(chosen), slot(pairs)
    table[own] = np.arange(len(chosen))
    place = table[wanted]
    same = chosen[place] == pairs
    shared = np.zeros(1 << 20, bool)
    shared[own[table[own] != np.arange(len(chosen))]] = True
    rest = np.flatnonzero(shared[wanted] & ~same)
    place[rest] = np.minimum(np.searchsorted(chosen, pairs[rest]), len(chosen) - 1)
    same[rest] = chosen[place[rest]] == pairs[rest]
    return place, same


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The number of ids that each rule unpacks to."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - first_rule] if a >= first_rule else 1)
                       + (lengths[b - first_rule] if b >= first_rule else 1))
    return np.array(lengths, np.int64)


def unpack(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that packed symbols stand for."""
    while len(at := np.flatnonzero(symbols >= first_rule)):
        wide = np.repeat(symbols, np.where(symbols >= first_rule, 2, 1))
        pair = rules[symbols[at] - first_rule]
        to = at + np.arange(len(at))
        wide[to], wide[to + 1] = pair[:, 0], pair[:, 1]
        symbols = wide
    return symbols


def unpack_all(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """Like ``unpack``, for many symbols: every rule is unpacked once and then copied."""
    n_symbols = first_rule + len(rules)
    bodies = unpack(np.arange(n_symbols, dtype=np.uint32), rules, first_rule)
    sizes = np.concatenate((np.ones(first_rule, np.int64), lengths))
    n = sizes[symbols]
    from_body = np.repeat((np.cumsum(sizes) - sizes)[symbols] - (np.cumsum(n) - n), n)
    return bodies[from_body + np.arange(len(from_body))]


def unpack_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int,
                 start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of packed symbols; only symbols that touch them are unpacked."""
    sizes = np.ones(len(symbols), np.int64)
    ruled = symbols >= first_rule
    sizes[ruled] = lengths[symbols[ruled] - first_rule]
    upto = np.cumsum(sizes)
    lo, hi = np.searchsorted(upto, start, "right"), np.searchsorted(upto, end, "left") + 1
    skipped = int(upto[lo - 1]) if lo else 0
    return unpack(symbols[lo:hi], rules, first_rule)[start - skipped:end - skipped]


def _block(block: int, doc_ids: list, ids: list[np.ndarray], first_rule: int) -> pa.RecordBatch:
    sizes = np.array([len(x) for x in ids])
    ends = np.zeros(sizes.sum(), bool)
    ends[np.cumsum(sizes) - 1] = True
    rules, symbols, n_symbols = pack(np.concatenate(ids), ends, first_rule)
    width = 2 if first_rule + len(rules) <= 1 << 16 else 4
    row = {"shard": TaskContext.get().partitionId(), "block": block, "doc_ids": doc_ids, "n_tokens": sizes,
           "n_symbols": n_symbols, "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
           "lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(), "width": width,
           "symbols": symbols.astype(f"<u{width}").tobytes()}
    return pa.RecordBatch.from_arrays([
        pa.array([v], t) for v, t in zip(row.values(), _TYPES, strict=True)], list(row))


_TYPES = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(),
          pa.binary(), pa.binary(), pa.int32(), pa.binary()]


def write_token_blocks(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Encode every text of ``docs`` (doc_id long, text), add ``end_id`` and write the ids
    below ``path`` in ascending order of doc_id, null first.

    A null or empty text has the end id only; rows that repeat a doc_id are all stored,
    in the order of their texts. ``tokenizer_json`` is the content of a tokenizer file.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(sent.value)
        doc_ids, ids, held, block = [], [], 0, 0
        for batch in batches:
            for part in slices(batch, max_bytes=8 << 20):
                found, at = encoder.encode(part.column("text"))
                for doc_id, first, last in zip(part.column("doc_id").to_pylist(), at[:-1], at[1:], strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.append(found[first:last], np.uint32(end_id)))
                    held += len(ids[-1])
                    if held >= BLOCK_TOKENS:
                        yield _block(block, doc_ids, ids, encoder.size)
                        doc_ids, ids, held, block = [], [], 0, block + 1
        if ids:
            yield _block(block, doc_ids, ids, encoder.size)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, BLOCKS).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            rules = np.frombuffer(b["rules"], "<u4").reshape(-1, 2)
            symbols = np.frombuffer(b["symbols"], f"<u{b['width']}").astype(np.uint32)
            lengths = np.frombuffer(b["lengths"], "<u4").astype(np.int64)
            ids = unpack_all(symbols, rules, lengths, b["first_rule"]).astype("<u4").tobytes()
            n = np.array(b["n_tokens"], np.int64)
            upto = np.cumsum(n)
            for i in range(0, len(n), 1000):
                s = slice(i, i + 1000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"][s], pa.int64()), pa.array(b["first"] + upto[s] - n[s], pa.int64()),
                     pa.array(n[s], pa.int64()), pa.array(
                        [ids[4 * (hi - k):4 * hi] for hi, k in zip(upto[s].tolist(), n[s].tolist(), strict=True)],
                        pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size")).select(
        "shard", before(Window.orderBy("shard")).alias("shards_before"))
    starts = sizes.withColumn("blocks_before", before(Window.partitionBy("shard").orderBy("block"))).join(
        shards, "shard").select("shard", "block", (F.col("blocks_before") + F.col("shards_before")).alias("first"))
    return blocks.join(starts, ["shard", "block"]).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids binary")
