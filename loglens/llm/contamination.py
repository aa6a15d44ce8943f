"""Benchmark decontamination: find the word windows that documents share with test items.

The windows of all benchmark items go to every task as a hash set. Documents are
scanned where they lie, without a shuffle; a hash that fits is verified against the
words themselves. A benchmark whose text exceeds ``PART_BYTES`` is scanned for in
several parts, one after the other, so what is broadcast at a time stays bounded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import ALPHANUMERIC, slices, word_hashes, word_runs

WINDOW = 10
PART_BYTES = 64 << 20
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SIEVE_BITS = 20


class WindowSet:
    """The word windows of benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self._found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(dict)
        for item, text in items:
            words = _WORD.findall(text.encode().lower())
            if not words:
                continue
            n = min(window, len(words))
            hashes, _ = word_hashes(pa.array([text]), ALPHANUMERIC)
            for i, h in enumerate(word_runs(hashes, n).tolist()):
                same = self._found[n].setdefault(h, {})
                same.setdefault(b" ".join(words[i:i + n]), set()).add(item)
        self._sieves = {}
        for n, found in self._found.items():
            keys = np.fromiter(found, np.uint64, len(found))
            sieve = np.zeros(1 << _SIEVE_BITS, bool)
            sieve[keys >> np.uint64(64 - _SIEVE_BITS)] = True
            self._sieves[n] = sieve

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[set[int], set[str]]]]:
        """Number of words of each text; for texts with hits, the positions of the hit
        words and the items."""
        hashes, at = word_hashes(texts, ALPHANUMERIC)
        hits: dict[int, tuple[set[int], set[str]]] = {}
        words: dict[int, list[bytes]] = {}
        for n, sieve in self._sieves.items():
            runs = word_runs(hashes, n)
            maybe = np.flatnonzero(sieve[runs >> np.uint64(64 - _SIEVE_BITS)])
            rows = np.searchsorted(at, maybe, "right") - 1
            inside = maybe + n <= at[rows + 1]
            for p, row in zip(maybe[inside].tolist(), rows[inside].tolist(), strict=True):
                same = self._found[n].get(int(runs[p]))
                if same is None:
                    continue
                if row not in words:
                    words[row] = _WORD.findall(texts[row].as_py().encode().lower())
                first = p - int(at[row])
                items = same.get(b" ".join(words[row][first:first + n]))
                if items:
                    seen = hits.setdefault(row, (set(), set()))
                    seen[0].update(range(first, first + n))
                    seen[1].update(items)
        return np.diff(at), hits


def _window_sets(benchmark: DataFrame, window: int, part_bytes: int) -> Iterator:
    """Broadcast window sets that together hold every item of the benchmark."""
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(
            WindowSet([(r["item"], r["text"]) for r in rows], window))


def _report(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n_words, found = windows.value.scan(part.column("text"))
                hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                for row, (at, names) in found.items():
                    hits[row] = sorted(at.union(hits[row]))
                    items[row] = sorted(names.union(items[row]))
                kept = {"n_words": pa.array(n_words, pa.int64()), "hits": pa.array(hits, pa.list_(pa.int32())),
                        "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(
                    [kept.get(c, part.column(i)) for i, c in enumerate(part.schema.names)], part.schema.names)
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text): ``doc_id``, ``n_words``, ``hits``
    (sorted positions of the words inside windows of the benchmark) and ``items``
    (sorted ids, as strings, of the items those windows belong to).

    ``benchmark`` has item_id and text. Words are runs of ASCII letters and digits and
    of any characters beyond ASCII; A-Z count as a-z. A window is ``window`` consecutive
    words of an item, or the whole item if it has fewer. Texts that are null or without
    words have no hits, and such items no windows. Repeated rows are reported one by
    one; repeated items count once per id, a null id as the empty string. Other columns
    are ignored; empty tables give no rows or no hits.
    """
    found = docs.select(F.col("doc_id").cast("long"), "text", F.size(F.array()).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    sets = list(_window_sets(benchmark, window, part_bytes)) or [
        docs.sparkSession.sparkContext.broadcast(WindowSet([], window))]
    for windows in sets:
        found = found.mapInArrow(_report(windows), found.schema)
    return found.drop("text")


def _drop(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, found = windows.value.scan(part.column("text"))
                yield part.filter(pa.array([i not in found for i in range(part.num_rows)], pa.bool_()))
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a window of the benchmark."""
    for windows in _window_sets(benchmark, window, part_bytes):
        docs = docs.mapInArrow(_drop(windows), docs.schema)
    return docs


def _without_words(text: str, hits: set[int]) -> str:
    raw = text.encode()
    out, at = [], 0
    for i, word in enumerate(_WORD.finditer(raw.lower())):
        if i in hits:
            out.append(raw[at:word.start()])
            at = word.end()
    return b"".join([*out, raw[at:]]).decode()


def _cut(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, found = windows.value.scan(part.column("text"))
                texts = part.column("text").to_pylist()
                for row, (hits, _) in found.items():
                    texts[row] = _without_words(texts[row], hits)
                i = part.schema.get_field_index("text")
                yield part.set_column(i, part.schema.field(i), pa.array(texts, part.schema.field(i).type))
    return run


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                     part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with the words inside windows of the benchmark cut from their texts."""
    for windows in _window_sets(benchmark, window, part_bytes):
        docs = docs.mapInArrow(_cut(windows), docs.schema)
    return docs


