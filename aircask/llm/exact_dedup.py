"""Exact deduplication of texts with a stream that keeps one state entry for each distinct text."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.session import materialize, run_dir

# State lies in RocksDB on disk. Without preallocation a small partition takes little room.
STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Within this block, new streams keep their state on disk."""
    before = {key: spark.conf.get(key, None) for key in STATE}
    for key, value in STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SeenTexts:
    """The texts seen so far, in a folder that several runs can share.

    Batches of documents are added as digests. A stream takes in what is new
    since the last run and keeps an entry for each digest: the smallest doc_id,
    the file that row came from and the number of rows. Entries never expire.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, digests: DataFrame) -> None:
        """Take in rows of (doc_id, digest, located)."""
        digests.select("doc_id", "digest", "located").write.mode("append").parquet(f"{self.folder}/arrived")
        arrived = self.spark.readStream.schema("doc_id long, digest string, located string") \
            .parquet(f"{self.folder}/arrived")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "located"))
        entries = arrived.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))
        with _state_on_disk(self.spark):
            run = entries.writeStream.outputMode("update").format("noop").trigger(availableNow=True) \
                .option("checkpointLocation", f"{self.folder}/checkpoint").start()
            run.awaitTermination()

    def entries(self) -> DataFrame:
        """(digest, keep_id, kept_in, group_size) as the state holds it now."""
        state = self.spark.read.format("statestore").load(f"{self.folder}/checkpoint")
        first, size = (F.col("value")[name] for name in state.schema["value"].dataType.names)
        return state.select("key.digest", first["doc_id"].alias("keep_id"), first["located"].alias("kept_in"),
                            size.alias("group_size"))


def exact_duplicates(docs: DataFrame, key_digits: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row.

    Texts are equal if they are identical after runs of ASCII white space
    become one space; null counts as empty. Of equal texts the row with the
    smallest doc_id stays. Rows that repeat that doc_id stay too, and a row
    without doc_id stays only if no equal text has one. Columns other than
    doc_id and text are ignored.

    The state's key is the first `key_digits` hex digits of the text's SHA-256.
    Rows that share a key are compared on all their bytes, and if a key covers
    different texts these are told apart, so a short key changes no result.
    """
    folder = run_dir(docs.sparkSession, "exact-dedup")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("plain"))
    digest = F.substring(sha256(F.col("plain")), 1, key_digits).alias("digest")
    rows = materialize(plain.select("doc_id", sha256(F.col("plain")).alias("text_sha256"),
                                    F.input_file_name().alias("located"))
                       .withColumn("digest", F.substring("text_sha256", 1, key_digits)), f"{folder}/rows")
    seen = SeenTexts(docs.sparkSession, folder)
    seen.add(rows)
    entries = materialize(seen.entries(), f"{folder}/entries")
    found = rows.join(entries, "digest")
    hits = found.where("group_size > 1").select("doc_id").distinct()
    texts = plain.join(hits, plain.doc_id.eqNullSafe(hits.doc_id), "left_semi").select("doc_id", "plain", digest)
    # Minima and maxima are taken in each task first, so copies of a text shrink to one row a task.
    clashing = materialize(texts.groupBy("digest").agg(F.min("plain").alias("low"), F.max("plain").alias("high"))
                           .where("low != high").select("digest"), f"{folder}/clashing")
    if not clashing.isEmpty():
        apart = texts.join(clashing, "digest").groupBy("plain") \
            .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")) \
            .select(sha256(F.col("plain")).alias("text_sha256"), "keep_id", "group_size")
        clear = found.join(clashing, "digest", "left_anti")
        clashed = rows.join(clashing, "digest", "left_semi").join(apart, "text_sha256")
        found = clear.select("doc_id", "text_sha256", "keep_id", "group_size").unionByName(
            clashed.select("doc_id", "text_sha256", "keep_id", "group_size"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")
