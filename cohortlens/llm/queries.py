"""Ready-made jobs over a folder of corpus tables: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, html, jaccard, mixing, pii, quality, resample, sharding, simhash, topk, toxicity, word_bpe


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read(spark, folder, "documents"), ranks, keep=["doc_id"])
    decoded = byte_bpe.decode_tokens(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """UTF-8 size and token count of every document, and whether it exceeds ``limit`` tokens."""
    documents = read(spark, folder, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = word_bpe.count_tokens(documents, tokenizer_path("word_bpe_49k.json"), keep=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights 1, 2, 3 takes, and from which slot on."""
    mix = mixing.mix_sources(read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "slot")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for each vector whose id is divisible by 20."""
    return topk.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    shards = sharding.shard_documents(read(spark, folder, "documents"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and learned rules keep it."""
    judged = quality.judge_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    articles = html.extract_articles(read(spark, folder, "pages"))
    return articles.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    found = pii.find_personal_data(read(spark, folder, "documents"), output="found", keep=["doc_id"])
    strict = F.filter("found", lambda span: span["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(strict, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if a draw of a quarter takes it."""
    documents = read(spark, folder, "documents")
    gains = resample.bucket_gains(documents, read(spark, folder, "benchmark"))
    ranked = resample.rank_draw(resample.weigh(documents, gains, keep=["doc_id"]))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among those linked to it by 85% common four-word shingles."""
    return jaccard.similar_documents(read(spark, folder, "documents"))
