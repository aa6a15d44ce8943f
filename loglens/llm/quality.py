"""Quality rules: fixed text statistics and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed one- and two-token n-grams: one of a
trusted target corpus, one of the whole raw corpus. Its mean over a document's
n-grams does not depend on the document's length, and one threshold decides on every
document. All text work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import Workspace
from loglens.operators.sizing import sized_broadcast

#: Tokens count by their last characters. Most words of a large corpus are seen once and say
#: nothing, while their endings are as common in a small corpus as in a large one.
ENDING = 3
#: N-grams seen less often have a weight of 0 and are not stored.
LEAST_SEEN = 16
#: Larger tables of weights are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
#: Trusted documents that the target multinomial is fitted on, at most.
TRUSTED_ROWS = 50_000
#: Clean texts score about 0; a text passes unless its n-grams are markedly rarer in trusted texts.
MIN_SCORE = -0.3
#: Added to the count of every n-gram, in equal shares of both corpora, so that a rare one
#: says little.
SMOOTHING = 4.0

_SPACES = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_PUNCTUATION = r"[!-/:-@\[-`{-~]+"


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, F.lit(3), F.size(h)), lambda last, i: F.xxhash64(F.get(h, i), F.get(h, i + 1), last)))
    repeated = lambda s: F.transform(  # equal windows are neighbours in the sorted array
        F.filter(s, lambda w, k: (F.get(s, k - 1)["h"] == w["h"]) | (F.get(s, k + 1)["h"] == w["h"])),
        lambda w: w["i"])
    covered = lambda at: F.aggregate(
        F.zip_with(at, F.slice(at, F.lit(2), F.size(at)), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n)
    placed = lambda w: F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    # Most texts repeat no window, and telling so needs no sorting.
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
        _let(F.sort_array(placed(w)), lambda s: _let(F.sort_array(repeated(s)), covered))))


def text_statistics(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of a text; a null text counts as empty.

    White space separates words. ``n_dup_lines`` counts lines with a word that equal
    an earlier line; ``n_repeat_words`` counts words inside three-word windows found
    at least twice in the text, the first find included.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))
    return _let(F.array_remove(F.split(text, _SPACES), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def _grams(text: Column) -> Column:
    """Hashes of a text's tokens and of its pairs of neighbouring tokens, by their endings. Tokens
    are runs of ASCII punctuation, and runs of everything else but white space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), _PUNCTUATION, " $0 ")
    hashes = F.transform(F.array_remove(F.split(spaced, _SPACES), ""), lambda t: F.xxhash64(F.substring(t, -ENDING, ENDING)))
    return _let(hashes, lambda h: F.concat(h, F.transform(
        F.slice(h, F.lit(2), F.size(h)), lambda x, i: F.xxhash64(F.get(h, i), x))))


def ngram_weights(docs: DataFrame, trusted: DataFrame, trusted_rows: int = TRUSTED_ROWS,
                  least_seen: int = LEAST_SEEN) -> DataFrame:
    """``gram`` and ``weight`` of every n-gram seen ``least_seen`` times: the log of its share of
    the trusted texts' n-grams over its share of all texts' n-grams, smoothed by
    ``SMOOTHING``. Every n-gram of ``docs`` is counted; ``trusted`` gives doc_ids, of which the
    ``trusted_rows`` with the smallest hashes are used.
    """
    target = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(target.withColumn("_trusted", F.lit(1))), "doc_id", "left")
    grams = marked.select("_trusted", F.explode(_grams(F.col("text"))).alias("gram"))
    counts = Workspace(docs.sparkSession, "quality").store(grams.groupBy("gram").agg(
        F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("target")), "ngram-counts")
    totals = counts.agg(F.struct(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    share = lambda c: F.col(c) / F.greatest(F.col("_all")[c], F.lit(1)) + SMOOTHING / F.col("_all")["raw"]
    return counts.where(F.col("raw") >= least_seen).withColumn("_all", totals.scalar()).select(
        "gram", F.log(share("target") / share("raw")).alias("weight"))


def judge_quality(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the ``text_statistics``,
    ``base_failed``, the mean n-gram weight ``score`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them repeated. ``kept``:
    not base_failed and ``score >= min_score``. A null, empty or blank text has score 0
    and fails; repeated rows and rows without doc_id are judged like any other;
    without trusted documents only the order of scores has a meaning. Other columns
    are ignored, and an empty table gives an empty result.
    """
    weights = sized_broadcast(ngram_weights(docs, trusted), BROADCAST_BYTES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"),
                       F.inline(F.array(text_statistics(F.col("text")))), _grams(F.col("text")).alias("_grams"))
    grams = rows.select("_row", "doc_id", *statistics, F.explode_outer("_grams").alias("gram"))
    # A text's n-grams lie next to each other, so a task hands on one row for each text.
    scored = grams.join(weights, "gram", "left").groupBy("_row").agg(
        *[F.first(c).alias(c) for c in ("doc_id", *statistics)],
        F.avg(F.coalesce("weight", F.lit(0.0))).alias("score")).select(
        "doc_id", *statistics, failed.alias("base_failed"), "score")
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))


def drop_low_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects, all columns kept.
    Rows that share a doc_id go together if one of them is rejected; rows without
    doc_id stay."""
    rejected = judge_quality(docs, trusted).where(~F.col("kept")).select(
        F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")
