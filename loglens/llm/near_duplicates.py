"""Near-duplicate documents by MinHash over word shingles.

1. Every text becomes its set of shingle hashes and the minima of many universal
   hash functions over it; documents with equal sets are merged at once.
2. Minima are banded. In each bucket every document is compared with one leader
   only, so a bucket of m documents gives m - 1 pairs; signatures are compared
   first, then the full sets.
3. Confirmed links are joined into components by alternating star steps.
4. A document may be unlike its leader and still be linked to another member of the
   bucket. Where a cluster of buckets still holds several components, the documents
   outside its largest component are compared with all of its members, block by
   block inside tasks that return confirmed links only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.storage import Workspace
from loglens.llm.words import mix, slices, word_hashes, word_runs
from loglens.operators.sizing import sized_broadcast

BANDS = 32
ROWS = 6
#: Members of a cluster that one task compares with as many others.
BLOCK = 512
#: Below this share of equal minima two sets are taken as unlike without a look at
#: the sets: five standard deviations under the smallest similarity that counts.
_SLACK = 5.0
_SET_BYTES = 6

_RNG = np.random.Generator(np.random.PCG64(7))
_MUL = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)[:, None] | np.uint32(1)
_ADD = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)[:, None]

FEATURES = "doc_id long, n_shingles long, same binary, bands array<long>"
SETS = "doc_id long, signature binary, shingles binary"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over the set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 4096):
        np.minimum(out, (_MUL * x[i:i + 4096] + _ADD).min(axis=1), out=out)
    return out


def _shingle_sets(part: pa.RecordBatch, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, at = word_hashes(part.column("text"))
    runs = word_runs(words, k)
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if hi - lo >= k:
            yield np.unique(runs[lo:hi - k + 1])
        else:
            yield word_runs(words[lo:hi], hi - lo) if hi > lo else words[:0]


def _features(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for found in _shingle_sets(part, k):
                    if len(found) == 0:
                        rows.append((0, None, None))
                        continue
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for column in minima(found).reshape(BANDS, ROWS).T:
                        keys = mix(keys * np.uint64(3) + column)
                    same = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    rows.append((len(found), same, keys.view(np.int64)))
                n, same, bands = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(same, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "bands"])
    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(_shingle_sets(part, k))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([minima(x).tobytes() for x in sets], pa.binary()),
                     pa.array([x.view(np.uint8).reshape(-1, 8)[:, 8 - _SET_BYTES:].tobytes() for x in sets],
                              pa.binary())], ["doc_id", "signature", "shingles"])
    return run


def _as_set(raw: bytes) -> np.ndarray:
    wide = np.zeros((len(raw) // _SET_BYTES, 8), np.uint8)
    wide[:, :_SET_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, _SET_BYTES)
    return wide.view(np.uint64).ravel()


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate((x, y))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _least_equal(percent: int) -> int:
    """Equal minima that a pair at the threshold has but for ``_SLACK`` deviations."""
    p, n = percent / 100, BANDS * ROWS
    return int(n * p - _SLACK * (n * p * (1 - p)) ** 0.5)


def _confirm(percent: int):
    least = _least_equal(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sx, sy, x, y = (b.column(c) for c in ("sig_a", "sig_b", "set_a", "set_b"))
            good = [i for i in range(b.num_rows)
                    if np.count_nonzero(np.frombuffer(sx[i].as_py(), np.uint32)
                                        == np.frombuffer(sy[i].as_py(), np.uint32)) >= least
                    and _linked(_as_set(x[i].as_py()), _as_set(y[i].as_py()), percent)]
            yield b.select(["a", "b"]).take(pa.array(good, pa.int64()))
    return run


def _compare_block(percent: int):
    """Links between the ``outside`` rows of a block and its members of other
    components; one link for each two components is enough."""
    least = _least_equal(percent)

    def run(block: pd.DataFrame) -> pd.DataFrame:
        probe, member = block[block["outside"]], block[~block["outside"]]
        links = []
        if len(probe) and len(member):
            signs = np.frombuffer(b"".join(member["signature"]), np.uint32).reshape(len(member), -1)
            groups, ids = member["component"].to_numpy(), member["doc_id"].to_numpy()
            sets: dict[int, np.ndarray] = {}
            joined: set[tuple[int, int]] = set()
            for p in probe.itertuples():
                equal = (signs == np.frombuffer(p.signature, np.uint32)).sum(axis=1)
                mine = None
                for i in np.argsort(-equal, kind="stable"):
                    if equal[i] < least:
                        break
                    pair = (min(p.component, groups[i]), max(p.component, groups[i]))
                    if groups[i] == p.component or pair in joined:
                        continue
                    mine = _as_set(p.shingles) if mine is None else mine
                    if i not in sets:
                        sets[i] = _as_set(member["shingles"].iloc[i])
                    if _linked(mine, sets[i], percent):
                        joined.add(pair)
                        links.append((p.doc_id, ids[i]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _late_links(sets: DataFrame, pairs: DataFrame, found: DataFrame, percent: int,
                work: Workspace) -> DataFrame:
    """Links that no leader saw, between components that share a cluster of buckets.

    A cluster of n documents, k of them outside its largest component, is cut into a
    grid of blocks; each block compares up to ``BLOCK`` of the k with ``BLOCK`` of the n.
    """
    cluster = connected_components(pairs, work).withColumnRenamed("component", "cluster")
    member = work.store(cluster.join(found, "node", "left").select(
        F.col("node").alias("doc_id"), "cluster",
        F.coalesce("component", "node").alias("component")), "members")
    sizes = member.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    unsettled = work.store(sizes.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.max("n").alias("most"), F.count(F.lit(1)).alias("parts"),
        F.max_by("component", F.struct("n", "component")).alias("main")).where(
        "parts > 1 AND n > 2").select(
        "cluster", "main", F.ceil(F.col("n") / BLOCK).alias("columns"),
        F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("rows")), "unsettled-clusters")
    rows = work.store(member.join(unsettled, "cluster"), "unsettled-members").join(
        sets, "doc_id")
    place = F.xxhash64("doc_id")
    data = ["doc_id", "cluster", "component", "signature", "shingles"]
    members = rows.select(
        *data, F.lit(False).alias("outside"), F.pmod(place, "columns").alias("column"),
        F.explode(F.expr("sequence(0L, rows - 1)")).alias("row"))
    probes = rows.where("component <> main").select(
        *data, F.lit(True).alias("outside"),
        F.explode(F.expr("sequence(0L, columns - 1)")).alias("column"),
        F.pmod(place, "rows").alias("row"))
    return members.unionByName(probes).groupBy("cluster", "column", "row").applyInPandas(
        _compare_block(percent), "a long, b long")


def _with_sets(pairs: DataFrame, sets: DataFrame, end: str) -> DataFrame:
    return pairs.join(sets.select(F.col("doc_id").alias(end), F.col("signature").alias(f"sig_{end}"),
                                    F.col("shingles").alias(f"set_{end}")), end)


def _component_of(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """``df`` with the ids in ``column`` replaced by their components, if they have one."""
    known = components.select(F.col("node").alias(column), F.col("component").alias("_component"))
    return df.join(known, column, "left").withColumn(
        column, F.coalesce("_component", column)).drop("_component")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text): ``doc_id``, ``n_shingles``,
    ``component_id`` and ``kept``.

    A document's set holds its distinct runs of ``shingle_words`` words (white space
    separates words, ASCII capitals count as small), or its whole sequence of words
    if it has fewer. Two documents are linked if ``100 * common >= percent * union``.
    ``component_id`` is the smallest doc_id that links lead to, and that document is
    the one ``kept``. A null, empty or blank text has no shingles and no links. If a
    doc_id comes with several texts, each row is labelled by its own text. A row
    without doc_id has no links, a null component_id, and is kept. Other columns are
    ignored, and an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    features = work.store(texts.mapInArrow(_features(shingle_words), FEATURES), "features")
    named = features.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    first = work.store(named.groupBy("same").agg(F.min("doc_id").alias("first")), "first-copies")
    keys = work.store(named.join(first, (named["same"] == first["same"])
                                   & (named["doc_id"] == first["first"])).select(
        "doc_id", F.explode("bands").alias("key")), "band-keys")
    lead = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n"))
    lead = work.store(lead.where("n > 1").select("key", "leader"), "leaders")
    pairs = work.store(keys.join(lead, "key").where("doc_id <> leader").select(
        F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct(), "pairs")
    # Only documents that share a bucket need their sets again.
    ends = work.store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    sets = work.store(texts.join(sized_broadcast(ends), "doc_id").mapInArrow(_sets(shingle_words), SETS), "sets")
    links = work.store(_with_sets(_with_sets(pairs, sets, "a"), sets, "b").mapInArrow(
        _confirm(percent), "a long, b long"), "links")
    found = work.store(connected_components(links, work), "components")
    late = work.store(_late_links(sets, pairs, found, percent, work), "late-links")
    # Late links join whole components, so the last pass runs over those only.
    joined = _component_of(_component_of(late, "a", found), "b", found)
    wider = work.store(connected_components(joined, work), "joined-components")
    label = first.withColumn("component_id", F.col("first"))
    for step in (found, wider):
        label = _component_of(label, "component_id", step)
    label = work.store(label.select("same", "component_id"), "set-components")
    labelled = features.select("doc_id", "n_shingles", "same").join(label, "same", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return labelled.select("doc_id", "n_shingles", "component_id", F.coalesce(
        F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that ``near_duplicate_groups`` does not keep;
    all columns stay as they are."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
