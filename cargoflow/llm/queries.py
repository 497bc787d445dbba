"""Corpus jobs over the stored tables: each takes ``(spark, data_dir)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.llm import (
    block_names,
    byte_bpe,
    language_model,
    lexical_search,
    line_templates,
    main_text,
    packing,
    quality,
    secrets,
    sharding,
    simhash,
    warc,
)
from cargoflow.sources.tables import read_table

SHARDS = 40


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> tuple[str, int]:
    """Content of the word tokenizer's file, and the id that ends a document."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read(), 2


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, distances to the language's histograms and the verdict for every document."""
    rules = quality.quality_rules(read_table(spark, data_dir, "documents"), columns=["doc_id"])
    return rules.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; shard sizes differ by one row at most."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (text_bytes(F.col("text")) + 16).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    model = byte_bpe.sentencepiece_model(byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    encoded = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode_column(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_column(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, by weights learned from the pages that mark theirs."""
    pages = read_table(spark, data_dir, "pages")
    text = main_text.main_text_column(F.col("html"), main_text.learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across them."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in sequences of 4,096 tokens."""
    tokenizer, end = word_tokenizer()
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer, end)
    return packing.pack(pieces.drop("ids"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether it stays."""
    return block_names.exact_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written as WARC archives and read back."""
    return warc.archived_pages(read_table(spark, data_dir, "pages"), "page_id", "url", "html")


def documents_without_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with confirmed secrets masked."""
    forest = secrets.train_forest(secrets.made_up_findings(spark))
    return secrets.mask_secrets(read_table(spark, data_dir, "documents"), forest)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model that learns from six sevenths of them, beside that by word counts."""
    docs = read_table(spark, data_dir, "documents")
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return language_model.language_model_scores(docs, training, byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
