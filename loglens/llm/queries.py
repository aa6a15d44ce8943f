"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.contamination import find_contamination
from loglens.llm.infilling import fill_in_middle, original_text
from loglens.llm.mixing import mix_plan
from loglens.llm.near_duplicates import near_duplicate_groups
from loglens.llm.packing import cut_documents, pack_pieces
from loglens.llm.quality import judge_quality
from loglens.llm.secrets import KINDS, OPAQUE, scan_secrets
from loglens.llm.storage import Workspace
from loglens.llm.token_blocks import read_token_blocks, write_token_blocks
from loglens.llm.token_counts import count_tokens, read_vocabulary
from loglens.llm.toxicity import score_toxicity
from loglens.llm.url_rules import judge_urls
from loglens.llm.warc import assemble_captures, read_records, write_captures
from loglens.llm.whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    return judge_urls(_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "reason")


def _trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").where("quality = 1")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document; the documents labelled as
    good are the trusted target."""
    return judge_quality(_table(spark, data_dir, "documents"), _trusted(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    plan = mix_plan(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that lie inside windows of benchmark items."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back, one row per capture."""
    path = Workspace(spark, "archives").path("pages")
    write_captures(_table(spark, data_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path))
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return captures.select(
        F.get("metadata", F.lit(0))["headers"]["page-id"].try_cast("long").alias("page_id"), "payload_bytes",
        "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
        "target_uri")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, the places of all spans, how many are
    live, and the owners and repositories that hold each."""
    found = scan_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != OPAQUE[0])
    return found.select("doc_id", *[count(k[0]) for k in KINDS], F.sha2(places(known), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
                        F.transform("spans", lambda s: s["owners"]).alias("owners"),
                        F.transform("spans", lambda s: s["repositories"]).alias("repositories"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from the labels
    the models learn from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def unigram_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the pieces and scores of ``piece_bpe_32k.model`` in
    ``tokenizer_dir`` (default: $TOKENIZER_DIR), taken as a unigram vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(_table(spark, data_dir, "documents"), read_vocabulary(f"{folder}/piece_bpe_32k.model"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of the rewritten text and of
    the text put together again from it."""
    made = fill_in_middle(_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       digest(F.col("output")).alias("output_sha256"), digest(original_text()).alias("restored_sha256"))


def _word_tokenizer(tokenizer_dir: str | None) -> str:
    with open(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's pieces in training sequences of up to 4096 tokens."""
    pieces = cut_documents(_table(spark, data_dir, "documents"), _word_tokenizer(tokenizer_dir))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding."""
    return whiten(_table(spark, data_dir, "embeddings"))


def store_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` encoded with ``word_bpe_49k.json``, written as token blocks and read back:
    ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document."""
    path = Workspace(docs.sparkSession, "token-blocks").path("blocks")
    write_token_blocks(docs, path, _word_tokenizer(tokenizer_dir))
    return read_token_blocks(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token blocks, read back."""
    return store_tokens(_table(spark, data_dir, "documents"))
