"""Corpus operators against brute force on small made-up rows, odd ones included."""

import collections
import gzip
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import contamination, mixing, near_duplicates, quality, queries, secrets, token_blocks, token_counts
from loglens.llm import toxicity, url_rules, warc, words
from loglens.llm.components import connected_components
from loglens.llm.storage import Workspace

DOCS = "doc_id long, text string, source string, kind string, score double"
BASE = [f"w{i}" for i in range(60)]


def _docs(spark, texts, source="s"):
    """Documents with columns whose names clash with those the operators make."""
    return spark.createDataFrame([(i, t, source, "k", 1.0) for i, t in texts], DOCS)


def _odd(spark):
    return _docs(spark, [(1, None), (2, ""), (3, " \t\n"), (None, "a b c"), (4, "a b c"), (4, "a b c"),
                         (5, "x" * 50_000 + " y"), (6, "long " * 30_000)])


def test_word_hashes_agree_with_split():
    texts = ["The  cat\tsat", None, "", "THE Éa éa", "x" * 3_000_000 + " the", " a"]
    found, at = words.word_hashes(pa.array(texts))
    want = [w for t in texts for w in (t or "").encode().lower().split()]
    assert np.diff(at).tolist() == [len((t or "").encode().lower().split()) for t in texts]
    known = {}
    assert all(known.setdefault(w, h) == h for w, h in zip(want, found.tolist(), strict=True))
    assert len(set(known.values())) == len(known)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}


def test_near_duplicates_link_at_the_threshold_only(spark):
    near = [*BASE[:-3], "other", *BASE[-2:]]
    far = [*BASE[:20], *[f"z{i}" for i in range(40)]]
    docs = _docs(spark, [(9, " ".join(BASE)), (3, " ".join(BASE).upper()), (5, " ".join(near)), (6, " ".join(far)),
                         (7, None), (8, ""), (None, " ".join(BASE))])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, 2).collect()}
    assert {i: found[i].component_id for i in found} == {9: 3, 3: 3, 5: 3, 6: 6, 7: 7, 8: 8, None: None}
    assert {i for i in found if not found[i].kept} == {9, 5}
    assert found[7].n_shingles == 0 and found[9].n_shingles == 59


def _statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(zip(found, found[1:], found[2:], strict=False))
    hit = {i + j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(hit))


def test_text_statistics(spark):
    texts = ["a b c a b c a b", "x\ny\nx\n \nx", "é# |*", None, "", "one two", "q q q q q"]
    docs = _docs(spark, list(enumerate(texts)))
    rows = docs.select("doc_id", quality.text_statistics(F.col("text")).alias("s")).collect()
    assert {r.doc_id: tuple(r.s) for r in rows} == {i: _statistics(t) for i, t in enumerate(texts)}


def test_quality_rejects_junk_and_keeps_clean_text(spark):
    rng = np.random.default_rng(1)
    clean = [(i, " ".join(rng.choice(BASE[:10], 80))) for i in range(40)]
    junk = [(100 + i, " ".join(f"{w}###" for w in rng.choice(BASE[:10], 80))) for i in range(10)]
    docs = _docs(spark, clean + junk + [(200, None)])
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    kept = {r.doc_id for r in quality.judge_quality(docs, trusted).where("kept").collect()}
    assert kept == {i for i, _ in clean}
    assert {r.doc_id for r in quality.drop_low_quality(docs, trusted).collect()} == kept


def test_quality_rejects_junk_in_a_large_vocabulary(spark):
    # Made-up texts; nearly all of their words are seen once.
    rng = np.random.default_rng(6)
    clean = [(i, " ".join(f"w{n}" for n in rng.integers(0, 10**9, 3000)) + " of the" * 300) for i in range(400)]
    junk = [(1000 + i, " ".join(f"z{n}" for n in rng.integers(0, 40, 80))) for i in range(10)]
    docs = _docs(spark, clean + junk)
    trusted = spark.createDataFrame([(i,) for i in range(200)], "doc_id long")
    scores = {r.doc_id: r.score for r in quality.judge_quality(docs, trusted).where("doc_id >= 1000").collect()}
    assert max(scores.values()) < quality.MIN_SCORE


def test_quality_scores_equal_plain_counting(spark):
    rng = np.random.default_rng(8)
    texts = [(i, " ".join(rng.choice(["the", "fishing", "nation,", "station", "###", "é-x"], 60))) for i in range(30)]
    texts += [(None, "the the"), (3, "station the"), (50, None)]
    trusted = set(range(12))

    def grams(text):
        tokens = [t[-3:] for t in re.sub(r"([!-/:-@\[-`{-~]+)", r" \1 ", text or "").split()]
        return tokens + list(zip(tokens, tokens[1:]))

    raw = collections.Counter(g for _, t in texts for g in grams(t))
    target = collections.Counter(g for i, t in texts if i in trusted for g in grams(t))
    smooth = quality.SMOOTHING / raw.total()
    weight = {g: np.log((target[g] / target.total() + smooth) / (n / raw.total() + smooth))
              for g, n in raw.items() if n >= quality.LEAST_SEEN}
    want = sorted(sum(weight.get(g, 0.0) for g in grams(t)) / max(len(grams(t)), 1) for _, t in texts)
    labels = spark.createDataFrame([(i,) for i in trusted], "doc_id long")
    assert sorted(r.score for r in quality.judge_quality(_docs(spark, texts), labels).collect()) == pytest.approx(want)


def test_url_rules(spark):
    urls = ["http://a.EXAMPLE.net/en/x?q", "https://b.net/de", "ftp://net/", "http://xnet/", "http://b.net", None,
            "no scheme", "http://example.com/de/1#f", "http://fine.dev/login", "http://fine.dev/loginless"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    rows = url_rules.judge_urls(pages).collect()
    assert len(rows) == len(urls) + 1
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {
        0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("net/", "block"), 3: (None, "allow"),
        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: ("example.com/de/", "block"),
        8: (None, "block"), 9: (None, "allow")}


def test_gambling_advertising_and_tracking_sites_are_blocked(spark):
    # Made-up addresses.
    blocked = ["https://lucky-casino.test/a", "http://mybigcasino.test/", "http://best-bets.test/x", "http://ads.paper.test/1",
               "http://pixel.shop.test/i.gif", "http://paper.test/ads/7", "http://go-track.test",
               "http://shop.test/user/login?next=1", "http://shop.test/Cart/"]
    allowed = ["http://paper.test/history-of-casino-buildings", "http://music.test/track/7", "http://roads.test/",
               "http://alphabets.test/bets", "https://wiki.test/wiki/Cart", "https://www.ad.test", "http://track-and-field.test",
               "http://pixel-art.test/", "http://docs.test/how-to-login"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    found = {r.page_id for r in url_rules.judge_urls(pages).where("verdict = 'block'").collect()}
    assert found == set(range(len(blocked)))


def test_mixing_meets_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), [None, "a", "b"][i % 3]) for i in range(600)],
                                 "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).collect()
    assert sorted(plan) == sorted(mixing.mix_plan(docs).collect())
    for source in (None, "a", "b"):
        rows = [r for r in plan if r.source == source]
        assert abs(sum(r["size"] * len(r.shards) for r in rows) - rows[0].target) <= 4
        assert max(len(r.shards) for r in rows) <= 2
    assert mixing.mix_sources(docs).count() == sum(len(r.shards) for r in plan)


def test_contamination(spark):
    test = spark.createDataFrame([(1, " ".join(BASE[:12])), (2, "Short item"), (3, None), (4, "...")],
                                 "item_id int, text string")
    docs = _docs(spark, [(1, "x " + ", ".join(BASE[1:13]).upper()), (2, " ".join(BASE[:9])), (3, "a short, item!"),
                         (4, None)])
    for part_bytes in (1 << 20, 10):
        rows = contamination.find_contamination(docs, test, part_bytes=part_bytes).collect()
        assert {r.doc_id: (r.n_words, r.hits, r["items"]) for r in rows} == {
            1: (13, list(range(1, 12)), ["1"]), 2: (9, [], []), 3: (3, [1, 2], ["2"]), 4: (0, [], [])}
    assert [r.doc_id for r in contamination.drop_contaminated(docs, test).collect()] == [2, 4]
    assert contamination.cut_contaminated(docs, test).where("doc_id = 3").first().text == "a , !"


def test_token_blocks_round_trip():
    rng = np.random.default_rng(2)
    ids = np.tile(rng.integers(0, 50, 500), 40).astype(np.uint32)
    ends = np.arange(len(ids)) % 333 == 332
    ends[-1] = True
    rules, packed, sizes = token_blocks.pack(ids, ends, 50)
    assert len(packed) < len(ids) / 3 and sizes.sum() == len(packed) and len(sizes) == ends.sum()
    assert (token_blocks.unpack(packed, rules, 50) == ids).all()
    lengths = token_blocks.rule_lengths(rules, 50)
    assert (token_blocks.unpack_all(packed, rules, lengths, 50) == ids).all()
    assert (token_blocks.unpack_range(packed, rules, lengths, 50, 777, 4321) == ids[777:4321]).all()


def test_packing_goes_on_while_pairs_are_frequent():
    ids = np.zeros(1 << 14, np.uint32)
    ends = np.arange(len(ids)) == len(ids) - 1
    rules, packed, _ = token_blocks.pack(ids, ends, 50)
    assert len(packed) <= token_blocks.LEAST_PAIRS + 1
    assert (token_blocks.unpack(packed, rules, 50) == ids).all()


def test_stored_tokens_are_the_tokenizers(spark, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    texts = ["It's 12 o'clock", "á ́b <|endoftext|>x\x85y", "", None, "It's"]
    token_blocks.write_token_blocks(_docs(spark, list(enumerate(texts))), f"{tmp_path}/t", content)
    t, at = Tokenizer.from_str(content), 0
    for row in sorted(token_blocks.read_token_blocks(spark, f"{tmp_path}/t").collect()):
        want = [*t.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, want)
        at += len(want)


@pytest.mark.parametrize("with_bytes", [False, True])
def test_unigram_counts_equal_the_tokenizers_model(with_bytes):
    from tokenizers import Tokenizer, models, pre_tokenizers

    rng = np.random.default_rng(3)
    pieces = {"".join(rng.choice(list("▁abc"), rng.integers(1, 5))) for _ in range(60)}
    vocabulary = [("<unk>", 0.0), *((p, float(-rng.integers(1, 6))) for p in sorted(pieces))]
    vocabulary += [(f"<0x{i:02X}>", -9.0) for i in range(256)] if with_bytes else []
    t = Tokenizer(models.Unigram(vocabulary, 0, with_bytes))
    t.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    counter = token_counts.UnigramCounter(vocabulary)
    for _ in range(500):
        text = "".join(rng.choice(list("abc é\n"), 12))
        assert counter.count(text.encode()) == len(t.encode(text).ids), text


def test_secrets(spark):
    # The credentials are made up for this test.
    own, shared = "Zq8" * 8, "Ab1" * 8
    docs = spark.createDataFrame(
        [(1, f'é token = "{"k" * 12}" {own}', "a"), (2, f"password=short {shared}", "a"), (3, f"x {shared}", "b"),
         (4, f"AKIA{'Q' * 14} {'0af' * 6}", "b"), (5, None, None)], "doc_id long, text string, source string")
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    assert rows == {1: [("assign", 2, 23), ("opaque", 25, 49)], 2: [], 3: [],
                    4: [("access", 0, 18), ("hex", 19, 37)], 5: []}


def test_secrets_in_copied_texts_stay_live(spark):
    # The credentials are made up for this test.
    own, example = "Zq8" * 8, "Ab1" * 8
    docs = spark.createDataFrame(
        [(i, f"key {own}", f"s{i}") for i in range(8)] + [(10 + i, f"manual {i} {example}", f"s{i}") for i in range(8)],
        "doc_id long, text string, source string")
    rows = {r.doc_id: [s.kind for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    assert rows == {i: ["opaque"] for i in range(8)} | {10 + i: [] for i in range(8)}


def test_secret_spans_count_live_secrets(spark, tmp_path):
    # The credentials are made up for this test.
    rows = [(i, f"password={'k' * 12}" + f" note {i}", f"s{i}") for i in range(6)] + [(9, f"token={'q' * 12}", "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_assign, r.n_live) for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert found == {i: (1, 0) for i in range(6)} | {9: (1, 1)}


def test_captures_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(
        [(3, "http://a/1", "same é"), (1, "http://a/2", "same é"), (2, None, None), (4, "http://a/\r\nX: 1", "WARC/1.1\r\n\r\n")],
        "page_id long, url string, html string")
    warc.write_captures(pages, f"{tmp_path}/w")
    rows = {r.record_id: r for r in warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/w")).collect()}
    assert {k: (r.type, r.refers_to, r.payload_bytes, bytes(r.payload)) for k, r in rows.items()} == {
        "<urn:page:1>": ("response", None, 7, "same é".encode()), "<urn:page:2>": ("response", None, 0, b""),
        "<urn:page:3>": ("revisit", "<urn:page:1>", 7, b""), "<urn:page:4>": ("response", None, 12, b"WARC/1.1\r\n\r\n")}
    assert all(len(r.requests) == len(r.metadata) == 1 for r in rows.values())


def test_archives_of_many_gzip_members_and_damaged_ones_are_read():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    plain = [record % i for i in range(3)]
    zipped = b"".join(gzip.compress(r) for r in plain)
    assert list(warc.parse_archive(zipped)) == list(warc.parse_archive(b"".join(plain)))
    assert len(list(warc.parse_archive(zipped))) == 3
    assert [r[0] for r in warc.parse_archive(zipped[:-30])][:2] == ["<urn:0>", "<urn:1>"]



def test_toxicity_finds_held_out_texts(spark):
    # "grumblo" and "snarkel" stand for insults; all texts are made up for this test.
    rng = np.random.default_rng(4)
    text = lambda bad: " ".join([*rng.choice([f"{a}{b}" for a in "klmn" for b in ("ora", "ita", "umo")], 40), *bad])
    docs = _docs(spark, [(i, text(["grumblo", "snarkel"] if i % 4 == 0 else [])) for i in range(200)] + [(900, None)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert {r.doc_id for r in rows if r.predicted} == {i for i in range(200) if i % 4 == 0}
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 201


def test_toxicity_tells_long_words_apart_and_reads_unbroken_runs(spark):
    # "ordinarschelm" and the characters U+9F98 U+9750 stand for insults; all texts are made up for this test.
    rng = np.random.default_rng(5)
    words = [f"ordinar{a}{b}" for a in "klmn" for b in ("ora", "ita", "umo")]
    signs = [chr(0x4E00 + i) for i in range(10)]
    spaced = lambda bad: " ".join([*rng.choice(words, 40), *["ordinarschelm"] * bad])
    unbroken = lambda bad: "".join([*rng.choice(signs, 40), "\u9f98\u9750" * bad, *rng.choice(signs, 9)])
    docs = _docs(spark, [(i, (spaced if i % 2 else unbroken)(2 * (i % 16 < 2))) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 16 < 2)) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id for r in toxicity.score_toxicity(docs, labels).where("predicted = 1").collect()}
    assert found == {i for i in range(400) if i % 16 < 2}


def test_odd_and_empty_tables(spark):
    odd, labels = _odd(spark), spark.createDataFrame([(4, 1)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "b c")], "item_id int, text string")
    jobs = [near_duplicates.near_duplicate_groups, lambda d: quality.judge_quality(d, labels),
            lambda d: contamination.find_contamination(d, items), secrets.scan_secrets,
            lambda d: toxicity.score_toxicity(d, labels),
            lambda d: token_counts.count_tokens(d, [("<unk>", 0.0), ("a", -1.0)])]
    for job in jobs:
        assert len(job(odd).collect()) == 8
        assert job(odd.limit(0)).collect() == []
    assert mixing.mix_plan(odd).count() == 7 and mixing.mix_plan(odd.limit(0)).count() == 0
