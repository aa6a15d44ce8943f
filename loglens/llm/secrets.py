"""Secret scans that tell copied examples from live-looking credentials.

Patterns find candidate secrets with their places. Every candidate's hash is then
looked up across the corpus: how many repositories and how many owners hold it, copies of
one text counted once. An example key from a manual turns up in different texts of many
owners; a real one stays with its own, however often its text is copied.
All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import Workspace

#: name, pattern, group with the secret, least length of that group.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Long runs of key characters; they count only with a digit, a small and a capital
#: letter, and only while they are no copied example.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20)
#: Repositories and owners that must hold an example, or all owners if there are fewer.
EXAMPLE_HOLDERS = 5


def _matches(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """The matches of ``pattern`` in ``text``, left to right: the characters in the ``gap`` before
    each, its ``length``, and a ``hash`` of its secret, null if that is no candidate."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    fits = lambda v: F.length(v) >= least
    if order == len(KINDS):
        fits = lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")
    hashes = F.transform(secret, lambda v: F.when(fits(v), F.sha2(v, 256)))
    # There is one more gap than there are matches.
    found = F.transform(F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), hashes.alias("hash")), lambda m: F.struct(
        F.lit(order).alias("order"), m["gap"].alias("gap"), m["length"].alias("length"), m["hash"].alias("hash")))
    found = F.filter(found, lambda m: m["length"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(
        F.array().cast("array<struct<order:int,gap:int,length:int,hash:string>>"))


def _place(matches: DataFrame) -> DataFrame:
    """``start`` and ``end`` of the candidates among ``matches`` (``row``, ``pos``, ``order``, ``gap``,
    ``length``, ``hash``), without opaque ones that touch another.

    Gaps and matches alternate, so their lengths add up to the places. Every step is a running
    sum or maximum along the text, so the work grows evenly with its matches.
    """
    so_far = Window.partitionBy("row", "order").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    spans = matches.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).withColumn(
        "start", F.col("end") - F.col("length")).where("hash IS NOT NULL")
    earlier = Window.partitionBy("row").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("order")).rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("order") < len(KINDS)
    spans = spans.withColumn("last_end", F.max(F.when(known, F.col("end"))).over(earlier)).withColumn(
        "next_start", F.min(F.when(known, F.col("start"))).over(later))
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", "end") >= F.col("end"))
    return spans.where(known | free).drop("pos", "gap", "length", "last_end", "next_start")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, owner and repository columns):
    ``doc_id`` and ``spans``, an array of ``start``, ``end``, ``kind``, ``hash``,
    ``repositories``, ``owners`` and ``live``, ordered by start, then kind.

    Spans of ``KINDS`` are always given; ``live`` says that the secret is no example:
    fewer than ``EXAMPLE_HOLDERS`` repositories or owners hold it in different texts.
    ``OPAQUE`` spans are given only if they are live and touch none of the others. Texts of
    any length are read whole. A null text has no spans, a null owner or repository is not counted, and
    repeated rows are reported one by one. Secrets leave a row only as hashes. Other
    columns are ignored.
    """
    work = Workspace(docs.sparkSession, "secrets")
    text = F.coalesce("text", F.lit(""))
    found = work.store(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"), F.xxhash64(text).alias("copy"),
        F.concat(*[_matches(text, i, *k[1:]) for i, k in enumerate((*KINDS, OPAQUE))]).alias("matches")), "matches")
    each = work.store(_place(found.select("row", "owner", "repository", "copy", F.posexplode("matches").alias(
        "pos", "match")).select("row", "owner", "repository", "copy", "pos", "match.*")), "spans")
    holder = F.min(F.struct(F.col("owner").isNull(), "owner", "repository"))
    texts = each.groupBy("hash", "copy").agg(holder.alias("holder"))
    per_owner = texts.groupBy("hash", "holder.owner", "holder.repository").agg(F.lit(1).alias("n"))
    spread = work.store(per_owner.groupBy("hash", "owner").agg(F.count("repository").alias("n")).groupBy("hash").agg(
        F.sum("n").alias("repositories"), F.count("owner").alias("owners")), "ownership")
    owners = found.agg(F.count_distinct("owner")).scalar()
    many = F.greatest(F.lit(2), F.least(F.lit(EXAMPLE_HOLDERS), owners))
    judged = each.join(spread, "hash").withColumn(
        "live", F.least("owners", "repositories") < many).where((F.col("order") < len(KINDS)) | F.col("live"))
    kind = F.get(F.array(*[F.lit(k[0]) for k in (*KINDS, OPAQUE)]), F.col("order")).alias("kind")
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "order", "end", kind, "hash", "repositories", "owners", "live"))).alias("spans"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))
