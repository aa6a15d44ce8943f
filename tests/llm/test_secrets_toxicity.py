"""Secret scans against plain Python. All credentials here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from loglens.llm.secrets import KINDS, OPAQUE, scan_secrets

PATTERNS = [(name, re.compile(pattern), group, least) for name, pattern, group, least in (*KINDS, OPAQUE)]


def _spans(text):
    found = [(m.start(), order, m.end(), name) for order, (name, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if len(m[group]) >= least
             and (name != OPAQUE[0] or all(re.search(c, m[0]) for c in ("[0-9]", "[a-z]", "[A-Z]")))]
    known = [s for s in found if s[3] != OPAQUE[0]]
    return sorted(s for s in found if s in known or not any(k[0] < s[2] and s[0] < k[2] for k in known))


def test_spans_equal_comparing_all(spark):
    rng = random.Random(8)
    parts = ["password = ", "Token:", 'api_key": "', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "aB3" * 7, "/", " ",
             " ", "é😀 ", "\n", "x", "-", "secret=short "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "one" if i % 2 else "two") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    got = {r.doc_id: r.spans for r in scan_secrets(docs).collect()}
    for i, text in enumerate(texts):
        want = _spans(text)
        # Opaque spans that many texts share are examples and left out.
        assert [tuple(s)[:4] for s in got[i] if s.kind != OPAQUE[0]] == [s for s in want if s[3] != OPAQUE[0]]
        assert {tuple(s)[:4] for s in got[i]} <= set(want)
    alone = scan_secrets(docs.withColumn("source", F.lit("one"))).collect()
    assert {r.doc_id: [tuple(s)[:4] for s in r.spans] for r in alone} == {i: _spans(t) for i, t in enumerate(texts)}


def test_texts_with_very_many_secrets(spark):
    text = " ".join(f"{i:016x}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text, "one")], "doc_id long, text string, source string")
    spans = scan_secrets(docs).first().spans
    assert len(spans) == 100_000 and spans[-1].end == len(text)
