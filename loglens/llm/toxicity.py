"""Toxicity by two class-conditional Kneser-Ney models with shared backoff counts.

Expressions are whole words, and overlapping runs of characters in scripts that put no
spaces between words. Each hangs below its longer and its shorter beginning. At every
step down, each class keeps absolutely discounted document counts and hands the
discounted mass to one shared distribution: by how many different expressions of the whole
corpus continue each beginning, however often each of them occurs. So a frequent
word is judged by its own counts, and a rare one as its beginning is, which inflected and
compounded forms share. A document's score compares both log-likelihoods per expression.
Only evidence beyond a margin counts, so the topic or language of a long ordinary text
can't add up to a verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import Workspace
from loglens.operators.sizing import sized_broadcast

#: Scripts written without spaces between words.
UNBROKEN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u30FC\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Characters of an expression in such a script.
RUN = 4
# The numbers below did best in four-fold cross-validation among labelled documents.
#: Letters of the shorter and the longer beginning of a word, and of an expression in an unbroken script.
BEGINNINGS = ((4, 2), (7, 3))
DISCOUNT = 3.0
MARGIN = 2.5
#: Evidence per word at which a text scores 0.7.
LIMIT = 0.015
#: Different expressions, and labelled documents that hold them.
COUNTS = ("forms", "toxic", "ordinary")
#: Labelled documents that the class counts are fitted on, at most.
LABELLED_ROWS = 250_000


def expressions(text: Column) -> Column:
    """The words of a text in lower case, and from every character of an unbroken script
    on, up to ``RUN`` characters."""
    text = F.lower(F.coalesce(text, F.lit("")))
    found = lambda letters: F.regexp_extract_all(text, F.lit(f"{letters}+"), F.lit(0))
    runs = F.regexp_extract_all(text, F.lit(rf"(?=({UNBROKEN}{{1,{RUN}}}))"), F.lit(1))
    # All unbroken scripts start at U+0E00; most texts stay below and need only the simple pattern.
    return F.when(text.rlike(r"[\x{E00}-\x{10FFFF}]"), F.concat(
        found(rf"[\p{{L}}\p{{M}}&&[^{UNBROKEN}]]"), runs)).otherwise(found(r"[\p{L}\p{M}]"))


def _step(nodes: DataFrame, above: DataFrame, keys: list[str]) -> DataFrame:
    """``nodes`` with the ``evidence`` of the node ``above`` that shares their ``keys``,
    plus what their own counts add to it."""
    backoff = nodes.groupBy(*keys).agg(*[
        F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_backoff") for c in ("toxic", "ordinary")])
    above = above.select(*keys, F.col("evidence").alias("_above"), *[F.col(c).alias(f"{c}_above") for c in COUNTS])
    joined = nodes.join(above.join(backoff, keys) if keys else above.crossJoin(backoff), keys or None)

    def probability(c: str) -> Column:
        shared = F.col("forms") / F.col("forms_above")
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + F.col(f"{c}_backoff") * shared
        return F.when(F.col(f"{c}_above") > 0, own / F.greatest(f"{c}_above", F.lit(1))).otherwise(shared)

    added = F.log(probability("toxic") / probability("ordinary"))
    # What few toxic texts hold may be cleared by its counts, but not accused.
    added = F.when(F.col("toxic") > DISCOUNT, added).otherwise(F.least(added, F.lit(0.0)))
    return joined.select(*nodes.columns, (F.col("_above") + added).alias("evidence"))


def expression_evidence(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``word``, an expression's hash, and ``evidence``: by how much more than ``MARGIN`` the log-probability of
    an expression in toxic texts exceeds that in ordinary ones, where it does.

    ``labels`` has doc_id and toxic (0 or 1); the ``labelled_rows`` rows with the
    smallest hashes are used. The shared counts cover the expressions of every document of ``docs``.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    seen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left").select(
        "toxic", F.explode(F.array_distinct(expressions(F.col("text")))).alias("word"))
    work = Workspace(docs.sparkSession, "toxicity")
    counts = seen.groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"),
        F.count_if(F.col("toxic") == 0).alias("ordinary"))
    short, long = (F.substring("word", F.lit(1), F.when(F.col("word").rlike(f"^{UNBROKEN}"), run).otherwise(letters))
                   for letters, run in BEGINNINGS)
    words = work.store(counts.select("word", short.alias("short"), long.alias("long"), F.lit(1).cast("bigint").alias("forms"),
                                     "toxic", "ordinary"), "counts")
    total = lambda nodes, *keys: nodes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS])
    longer = work.store(total(words, "short", "long"), "longer-beginnings")
    shorter = work.store(total(longer, "short"), "shorter-beginnings")
    found = _step(shorter, total(shorter).withColumn("evidence", F.lit(0.0)), [])
    found = _step(longer, found, ["short"])
    found = _step(words, found, ["short", "long"])
    return work.store(found.select(F.xxhash64("word").alias("word"), (F.col("evidence") - MARGIN).alias(
        "evidence")).where("evidence > 0"), "evidence")


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``score`` (0 to 1, higher
    is likelier toxic) and ``predicted`` (1 from a score of 0.7 on).

    The score rises with the evidence per word and passes 0.7 at ``LIMIT``. A null or
    empty text scores 0, and so does every text if ``labels`` has no toxic row.
    Repeated rows and rows without doc_id are scored one by one; a doc_id labelled
    twice counts as toxic if one label says so. Other columns are ignored.
    """
    evidence = sized_broadcast(expression_evidence(docs, labels, labelled_rows))
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    words = rows.select("doc_id", "_row", F.explode_outer(F.transform(
        expressions(F.col("text")), lambda w: F.xxhash64(w))).alias("word"))
    mean = words.join(evidence, "word", "left").groupBy("_row", "doc_id").agg(
        (F.coalesce(F.sum("evidence"), F.lit(0.0)) / F.count(F.lit(1))).alias("mean"))
    score = F.col("mean") / (F.col("mean") + F.lit(LIMIT * 3 / 7))
    return mean.select("doc_id", score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))
