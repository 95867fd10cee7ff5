"""Prepares a corpus for training: good documents, one of each, redacted, mixed and encoded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, mixing, pii, quality, simhash
from cohortlens.llm.queries import read, tokenizer_path
from cohortlens.session import new_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that meet the fixed limits and the rules learned from ``labels``."""
    return quality.keep_good(docs, read(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced, and their new lengths."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix by source weights takes them."""
    return mixing.draw_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return byte_bpe.encode_texts(docs, tokenizer_path("byte_bpe_50k.tiktoken"), keep=["doc_id", "lang", "source"])


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's table is stored in shared storage for the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
