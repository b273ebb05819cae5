"""A corpus ready for training: cleaned, deduplicated, mixed and encoded.

Each stage works on all documents that the one before kept, and its result is
written before the next stage reads it. Documents are told apart by doc_id:
rows that share one are kept or dropped together, and rows without one stay
until the end. Null texts count as empty, and columns other than those of
documents are left out.

    spark-submit --py-files aircask.zip corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.llm import exact_dedup, mixing, simhash, site_quality, token_codec
from aircask.llm.bpe import tokenizer_json
from aircask.llm.queries import language_targets
from aircask.session import materialize, run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in `dropped`."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that text and site together mark as bad."""
    judged = site_quality.site_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.col("source"), F.col("lang"))
    return _without(docs, judged.where(~F.col("keep")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    return _without(docs, simhash.near_duplicates(docs, shingle=3, max_bits=3).where("doc_id != component_id"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that small languages get a larger share of the tokens."""
    labelled = docs.select("doc_id", F.col("lang").alias("domain")) \
        .join(spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id"), "doc_id", "left_semi")
    copies = mixing.mix(docs, labelled, language_targets(docs)).where("copies != 1").select("doc_id", "copies")
    return docs.join(copies, "doc_id", "left") \
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return token_codec.encode(docs, tokenizer_json(None, "byte_bpe_50k.json")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Rows without text are taken as empty documents."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
