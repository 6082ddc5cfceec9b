"""From raw documents to token ids for training, in stages.

Each stage takes what the one before it kept. Toxic documents go, then all but one copy
of every text and all but one of every group of near duplicates; the rest is mixed to the
sources' target weights and encoded. The first stage gives every row a key, by which the
later ones choose rows, as ids may be missing or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballpark.llm import exact_dedup, mixing, near_dedup, tokenizer, toxicity
from ballpark.llm.row_keys import keyed
from ballpark.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on the table labels doesn't reject."""
    return keyed(toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target takes it."""
    return mixing.repeated(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and ids, the token ids of the text."""
    return tokenizer.tokenized(docs).select("doc_id", "source", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents, each written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
