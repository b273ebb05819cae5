"""Document quality from the text and from the site it comes from, by hierarchical empirical Bayes."""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircask.llm import classifier
from aircask.llm.batches import map_rows
from aircask.session import materialize, run_dir

MOST_EXAMPLES = 20_000
KEEP_FROM = 0.5
# Shares of a text's bytes: capitals, digits, bars, exclamation marks, other symbols, line ends, white space.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!", b"#$%&*+<=>@[]^_`{}~\\", b"\n", b" \t"]
WIDTH = len(GROUPS) + 2

_MEMBERS = np.array([[b in group for group in GROUPS] for b in range(256)], float)


def features(text: bytes) -> list[float]:
    """Shares of character groups and of words that repeat the word before, and the average word length over 100."""
    words = text.split()
    if not words:
        return [0.0] * WIDTH
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MEMBERS / len(text)
    return [*shares.tolist(), sum(map(eq, words, words[1:])) / len(words), min(1.0, len(text) / len(words) / 100)]


def _described(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """The given string columns of each row, with its features."""
    names = list(columns)

    def make():
        def apply(ids, texts, *rest):
            return {"doc_id": ids, **dict(zip(names, rest)), "features": [features(t or b"") for t in texts]}
        return apply

    chosen = [column.cast("string").alias(name) for name, column in columns.items()]
    schema = ", ".join(["doc_id long", *[f"{name} string" for name in names], "features array<double>"])
    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *chosen), schema, make)


def _shrunk(prior: Column, spread: float) -> Column:
    """The group's mean after `spread` documents of the prior are added to it."""
    return (F.col("good") + spread * prior) / (F.col("n") + spread)


def _strength(groups: DataFrame) -> float:
    """How many documents a prior is worth: large if groups differ no more than chance makes them differ.

    Each group (good, n) is compared with the mean of what it is part of, `all_good` of `all_n` documents.
    """
    n, mean = F.col("n"), F.col("all_good") / F.col("all_n")
    # A group takes part in that mean, which brings the two closer together.
    free, chance = 1 - n / F.col("all_n"), mean * (1 - mean)
    found = groups.agg(F.sum(n * (F.col("good") / n - mean) ** 2), F.sum(chance * free), F.sum(n * free),
                       F.sum(n * chance) / F.sum(n)).first()
    if not found[2] or found[0] <= found[1]:
        return 1e6
    return float(np.clip(found[3] * found[2] / (found[0] - found[1]) - 1, 1, 1e6))


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, most: int = MOST_EXAMPLES) -> DataFrame:
    """(doc_id, host, path, evidence, site_quality, quality, keep) of every row.

    `labels(doc_id, quality)` marks good documents with 1 and bad ones with 0.
    A linear classifier of the text is fitted on at most `most` labelled rows.
    Its average over a host, and over a path within the host, says how good the
    site is. Small hosts are drawn towards the average of all documents, and
    small paths towards their host. `quality` is the chance that a document is
    good: the log-odds of its own text (`evidence`, against the labelled rows'
    average) plus those of its path. `keep` is set from KEEP_FROM on.

    A null host or path counts as a site of its own, a null text as empty.
    Without labels every text has the same evidence. Labels that are null or
    have no document are ignored. Every row gives a row, with repeated or null
    ids too. Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "site-quality")
    known = classifier.sample(labels.where("doc_id is not null and quality is not null")
                              .select("doc_id", F.col("quality").cast("int").alias("class")), most)
    described = materialize(_described(docs, {"host": host, "path": path}), f"{folder}/features")
    examples = materialize(described.join(known, "doc_id").select("features", "class"), f"{folder}/examples")
    model = classifier.fit(examples, 2, WIDTH)
    base = examples.agg(F.avg("class")).first()[0]
    base = min(max(0.5 if base is None else base, 1e-3), 1 - 1e-3)

    weights, intercept = model.weights[1] - model.weights[0], float(model.intercepts[1] - model.intercepts[0])
    logit = F.lit(intercept)
    for i, weight in enumerate(weights):
        logit = logit + F.col("features")[i] * float(weight)
    logit = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), logit))
    judged = described.select("doc_id", "host", "path", (logit - float(np.log(base / (1 - base)))).alias("evidence"),
                              (1 / (1 + F.exp(-logit))).alias("good"))

    paths = materialize(judged.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("*").alias("n")),
                        f"{folder}/paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    host_strength = _strength(hosts.withColumn("all_good", F.lit(good)).withColumn("all_n", F.lit(n)))
    of_hosts = hosts.select(F.col("host").alias("of_host"), F.col("good").alias("all_good"), F.col("n").alias("all_n"),
                            _shrunk(F.lit(good / n if n else 0.5), host_strength).alias("host_quality"))
    placed = paths.join(of_hosts, F.col("host").eqNullSafe(F.col("of_host")))
    sites = placed.select("of_host", F.col("path").alias("of_path"),
                          _shrunk(F.col("host_quality"), _strength(placed)).alias("site_quality"))
    log_odds = F.col("evidence") + F.log(F.col("site_quality") / (1 - F.col("site_quality")))
    return judged.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))) \
        .select("doc_id", "host", "path", "evidence", "site_quality", (1 / (1 + F.exp(-log_odds))).alias("quality")) \
        .withColumn("keep", F.col("quality") >= KEEP_FROM)
