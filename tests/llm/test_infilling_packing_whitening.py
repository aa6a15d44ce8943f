"""Fill-in-the-middle texts, packed sequences and whitened embeddings against brute force on
small made-up rows, odd ones included."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import infilling, packing, polynomials, queries, whitening
from loglens.llm.encoding import WordEncoder

#: Line separators and spaces that are white space to a tokenizer but not to a word splitter.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", " a", "a ", "one two  three\n", "a\x85b \x85<   c  \xa0", "<|endoftext|>x Y",
             "don't stop, it's 12.5", "été ́x Ω ﬁ", "漢字かな混じり", "x" * 60_000, "long " * 30_000, "a<P>b c", "<P", "<S", "> <M"]
DOCS = "doc_id long, text string, form string, length long, n string"


def _docs(spark, texts):
    """Documents with columns whose names clash with those the operators make."""
    return spark.createDataFrame([(i, t, "f", 7, "n") for i, t in texts], DOCS)


def _infilled(doc_id, text):
    """The rule of the rewrite, unit by unit."""
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    h = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_the_rule_and_can_be_undone(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *("".join(rng.choice("ab <PSM>\n\xa0é😀") for _ in range(rng.randrange(40))) for _ in range(300))]
    rows = [*enumerate(texts), *enumerate(texts[:20]), (None, "no id at all"), (-5, "below zero")]
    made = infilling.fill_in_middle(_docs(spark, rows)).withColumn("original", infilling.original_text())
    found = [(r.doc_id, *r[1:6], r.original) for r in made.collect()]
    want = [(i, *_infilled(i, t or ""), t or "") for i, t in rows]
    assert collections.Counter(found) == collections.Counter(want)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(_docs(spark, [])).count() == 0


def test_infilling_takes_other_markers_and_shares(spark):
    markers = infilling.Markers("<|pre|>", "<|suf|>", "<|mid|>")
    made = infilling.fill_in_middle(_docs(spark, [(i, f"a{i} b c|") for i in range(50)]), 100, 0, 1, markers)
    rows = made.withColumn("original", infilling.original_text(markers=markers)).collect()
    assert {r.form for r in rows} == {"psm"} and all(r.original == f"a{r.doc_id} b c|" for r in rows)
    for wrong in [("", "b", "c"), ("<a", "a>", "c"), ("ab", "b", "c"), ("a", "a", "c")]:
        with pytest.raises(ValueError, match="told apart"):
            infilling.Markers(*wrong)


def _tokenizer_json():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        return f.read()


def test_encoder_gives_the_ids_of_the_tokenizer_whatever_it_saw_before():
    tokenizer, encoder = Tokenizer.from_str(_tokenizer_json()), WordEncoder(_tokenizer_json())
    rng = random.Random(1)
    made = ["".join(rng.choice("ab'<|>\x85\xa0 ́É \t1😀ß　漢ﬁΣ") for _ in range(rng.randrange(20))) for _ in range(3000)]
    for texts in (ODD_TEXTS, made[:1500], made[1000:]):
        ids, at = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[at[i]:at[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert len(encoder.encode(pa.array([], pa.string()))[0]) == 0


def test_packed_pieces_hold_all_ids_within_the_capacity(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(" ".join("word" for _ in range(rng.randrange(60))) for _ in range(400)), "same text", "same text"]
    docs = _docs(spark, [*enumerate(texts), (5, "again"), (None, "no id")])
    capacity = packing.Capacity(tokens=128, documents=9, attention=64 * 64)
    cut = packing.cut_documents(docs, _tokenizer_json(), max_tokens=64)
    sequences = packing.join_sequences(packing.pack_pieces(cut, capacity)).collect()
    assert sorted(s.sequence_id for s in sequences) == list(range(len(sequences)))
    tokenizer, pieces = Tokenizer.from_str(_tokenizer_json()), collections.Counter()
    for s in sequences:
        ids = np.frombuffer(s.ids, "<u4").tolist()
        assert len(ids) == sum(s.lengths) <= 128 and len(s.lengths) <= 9 and sum(n * n for n in s.lengths) <= 64 * 64
        for doc_id, end, n in zip(s.doc_ids, itertools.accumulate(s.lengths), s.lengths, strict=True):
            pieces[doc_id, tuple(ids[end - n:end])] += 1
    want = collections.Counter()
    for doc_id, text in [*enumerate(texts), (5, "again"), (None, "no id")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.update((doc_id, tuple(ids[i:i + 64])) for i in range(0, len(ids), 64))
    assert pieces == want
    assert packing.pack_pieces(packing.cut_documents(_docs(spark, []), _tokenizer_json())).count() == 0


def _first_fit(lengths, tokens, documents, attention):
    """Sequences that placing one piece after the other into the first one with room needs."""
    room = []
    for n in lengths:
        at = next((r for r in room if r[0] >= n and r[1] >= 1 and r[2] >= n * n), None)
        if at is None:
            room.append(at := [tokens, documents, attention])
        at[:] = at[0] - n, at[1] - 1, at[2] - n * n
    return len(room)


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_plan_needs_few_sequences_and_keeps_every_limit(score):
    rng = random.Random(4)
    for documents, attention in ((None, None), (5, None), (12, None), (None, 3600)):
        lengths = sorted((min(int(rng.paretovariate(1)) + 3, 60) for _ in range(2000)), reverse=True)
        capacity = packing.Capacity(100, documents, attention)
        plan = packing.plan_sequences(collections.Counter(lengths), capacity, score)
        sequence, offset = plan.place(np.arange(len(lengths)), np.array(lengths))
        held = collections.defaultdict(list)
        for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), lengths, strict=True)):
            assert o == sum(held[s])
            held[s].append(n)
        assert len(held) == plan.n_sequences
        assert all(sum(h) <= 100 and len(h) <= (documents or 100) and sum(n * n for n in h) <= (attention or 10_000)
                   for h in held.values())
        assert plan.n_sequences <= 1.01 * _first_fit(lengths, 100, documents or 100, attention or 10_000) + 1
    assert packing.plan_sequences({60: 5, 40: 3, 20: 4}, packing.Capacity(100), score).n_sequences == 5
    for capacity in (packing.Capacity(59), packing.Capacity(100, 0), packing.Capacity(100, None, 3599)):
        with pytest.raises(ValueError, match="do not fit"):
            packing.plan_sequences({60: 1}, capacity)


def test_plan_grows_with_the_lengths_and_not_with_the_pieces():
    counts = {n: 1 + 7 * n % 50 for n in range(1, 400)}
    small = packing.plan_sequences(counts, packing.Capacity(400))
    large = packing.plan_sequences({n: 10**9 * c for n, c in counts.items()}, packing.Capacity(400))
    assert len(large.first) < 10 * len(small.first)


def test_characteristic_polynomial_roots_and_null_vectors():
    # Eigenvalues 9, 4, 4 and 0 in a rotated basis, scaled by 9 to stay whole.
    q = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)
    matrix = np.zeros((4, 4), object)
    matrix[:3, :3] = q @ np.diag([9, 4, 4]).astype(object) @ q.T
    found = {p: polynomials.polynomial_modulo(matrix, p).tolist() for p in polynomials.primes_below(2**31, 3)}
    polynomial = polynomials.join_remainders(found)
    assert polynomial == [0, -81 * 36 * 36, 36 * 36 + 2 * 81 * 36, -153, 1]
    roots = [polynomials.kth_root(polynomial, k, 154) for k in (1, 2, 3, 4)]
    assert [(r / 2**polynomials.FRACTION_BITS, n, i) for r, n, i in roots] == [(81, 1, 0), (36, 2, 0), (36, 2, 1), (0, 1, 0)]
    for root, n, _ in roots:
        v = polynomials.null_vectors(matrix, root, n)
        assert np.allclose(v.T @ v, np.eye(n), atol=1e-15)
        assert np.allclose(matrix.astype(float) @ v, root / 2**polynomials.FRACTION_BITS * v, atol=1e-13)


def test_null_vectors_of_eigenvalues_that_nearly_agree():
    # Two eigenvalues that differ by 2e-12 of their size: a double would mix their vectors.
    matrix = np.array([[10**12, 1, 0], [1, 10**12, 0], [0, 0, 5]], object)
    found = {p: polynomials.polynomial_modulo(matrix, p).tolist() for p in polynomials.primes_below(2**31, 5)}
    polynomial = polynomials.join_remainders(found)
    for k, sign in ((1, 1), (2, -1)):
        root, n, _ = polynomials.kth_root(polynomial, k, 10**13)
        assert n == 1 and root == 10**12 + sign << polynomials.FRACTION_BITS
        assert np.allclose(polynomials.null_vectors(matrix, root, 1)[:, 0], [0.5**0.5, sign * 0.5**0.5, 0], atol=1e-15)


def _embeddings(spark, rows):
    return spark.createDataFrame([(i, v, "l", 2) for i, v in rows], "vec_id long, embedding array<float>, vector string, n int")


def test_whitened_components_equal_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(0, 1, (300, 5)) @ rng.normal(0, .3, (5, 5))).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0] * 4, [3e38] * 5]
    rows = [*enumerate(vectors), *((i, vectors[7]) for i in range(1000, 1200)), (3, vectors[4]), (None, vectors[5]),
            *((5000 + i, v) for i, v in enumerate(odd))]
    found = whitening.whiten(_embeddings(spark, rows)).collect()
    x = np.floor(64 * np.array(vectors, np.float64)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov((distinct - total / n).T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    usable = [(i, v) for i, v in rows if v in vectors]
    assert len(found) == 5 * len(usable)
    by_row = collections.defaultdict(list)
    for r in found:
        by_row[r.vec_id, r.deviation].append(r)
    signs = {}
    for i, v in usable:
        at = np.floor(64 * np.array(v)).astype(np.int64) + 1_000_000
        got = sorted(by_row[i, int(((n * at - total) ** 2).sum())], key=lambda r: r.component)
        white = (at - total / n) @ axes / np.sqrt(variance)
        assert len(got) == 5 and [r.component for r in got] == [1, 2, 3, 4, 5]
        for r, w, e in zip(got, white, variance, strict=True):
            assert abs(abs(r.whitened) - abs(w)) < 1e-9 and abs(r.explained / (e / variance.sum()) - 1) < 1e-9
            assert abs(w) < 1e-6 or signs.setdefault(r.component, np.sign(r.whitened * w)) == np.sign(r.whitened * w)
            assert r.n == n and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(_embeddings(spark, rows)).count() == 0
    # All variance on one line: one component, however many dimensions; sums beyond 64 bits stay exact.
    line = whitening.whiten(_embeddings(spark, [(i, [2.0**40 * i, 0.0, 2.0**40 * i]) for i in range(4)])).collect()
    assert len(line) == 4 and {r.component for r in line} == {1} and {r.deviation for r in line} == {None}
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([0.2**0.5, 0.2**0.5, 1.8**0.5, 1.8**0.5])


def test_new_corpus_jobs_cover_their_tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    made = queries.infilling_documents(spark, data_dir)
    joined = made.join(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("want")).distinct(), "doc_id")
    assert made.count() == docs.count() and joined.where("restored_sha256 = want").count() >= docs.count()
    packed = queries.packed_sequences(spark, data_dir)
    assert packed.where("piece = 0").count() == docs.count()
    assert whitening.whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")).count() * 16 == queries.whitened_embeddings(spark, data_dir).count()
