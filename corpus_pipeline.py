"""Training corpus from raw documents: filter, clean, deduplicate, mask and pack, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.llm import line_templates, packing, quality, queries, secrets, simhash
from cargoflow.llm.storage import stored
from cargoflow.sources.tables import read_table


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and the length of its texts as they are now."""
    size = F.length("text").cast("long")
    return changed.select(*(F.coalesce(size, F.col(c)).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.quality_rules(docs).where("kept").select(*docs.columns)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines whose template recurs across them."""
    return _documents(line_templates.drop_recurring_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with confirmed secrets masked."""
    return _documents(secrets.mask_secrets(docs, secrets.train_forest(secrets.made_up_findings(spark))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a training sequence."""
    tokenizer, end = queries.word_tokenizer()
    return packing.pack(packing.token_pieces(docs, tokenizer, end))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_template_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
