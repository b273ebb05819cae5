"""Each operator applied to a folder of tables, as functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.llm import (collocations, credentials, exact_dedup, language_model, mixing, packing, simhash, site_quality,
                         token_codec, token_count, topk, toxicity)
from aircask.llm.bpe import tokenizer_json

MOST_TOKENS = 2048
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(parts: int) -> Column:
    """A fixed part number for each document, to hold some back from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    found = token_codec.round_trip(_table(spark, folder, "documents"), tokenizer_json(tokenizers, "byte_bpe_50k.json"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, with its source as host and the source's section in one language as path."""
    return site_quality.site_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                                     F.col("source"), F.col("lang"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is. A third of the labels are held out."""
    labels = _table(spark, folder, "labels").where(_part(3) != 1)
    return toxicity.toxicity(_table(spark, folder, "documents"), labels) \
        .select("doc_id", (_part(3) == 1).alias("held_out"), "score",
                (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "neighbours")


def language_targets(docs: DataFrame) -> dict[str, float]:
    """Each language's share of the documents, drawn towards equal shares by a power of 0.7."""
    counts = docs.where("lang is not null").groupBy("lang").count().collect()
    return {lang: n ** 0.7 for lang, n in counts}


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix in which small languages weigh more than in the corpus."""
    docs = _table(spark, folder, "documents")
    labelled = docs.select("doc_id", F.col("lang").alias("domain")) \
        .join(_table(spark, folder, "labels").select("doc_id"), "doc_id", "left_semi")
    return mixing.mix(docs, labelled, language_targets(docs))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each set of equal ones."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document."""
    return credentials.find_credentials(_table(spark, folder, "documents")) \
        .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
                "spans")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a language model finds each document. A seventh of them is held out from training."""
    docs = _table(spark, folder, "documents")
    model = language_model.train(docs.where(_part(7) != 2))
    return language_model.score(docs, model) \
        .select("doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known",
                F.lit(model.frequent.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of each document, and whether it is over the limit."""
    return token_count.count_tokens(_table(spark, folder, "documents"), tokenizer_json(tokenizers, "word_bpe_49k.json")) \
        .withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_json(tokenizers, "byte_bpe_50k.json"), MOST_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MOST_TOKENS)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
