"""Rates at which documents enter a training mix, so that its domains have given shares of the tokens."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircask.llm import classifier
from aircask.llm.batches import Shared, map_rows
from aircask.session import materialize, run_dir

MOST_EXAMPLES = 5_000
CLOSE = 1e-6
# The fit ends once so many steps haven't halved what is missing.
PATIENCE = 20
WIDTH = 256


def features(text: bytes) -> np.ndarray:
    """The square roots of the byte values' shares in the text."""
    return np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=WIDTH) / max(1, len(text)))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], most: int = MOST_EXAMPLES) -> DataFrame:
    """(doc_id, n_tokens, posteriors array<double>) of every row, in the order of `domains`.

    `labelled(doc_id, domain)` names the domain of some documents. A linear
    classifier is fitted on at most `most` of them. Tokens are words between ASCII white space.
    """
    def make_features():
        return lambda ids, texts, classes: {"features": [features(t or b"").tolist() for t in texts], "class": classes}

    place = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    known = classifier.sample(labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
                              .select("doc_id", place.alias("class")), most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    examples = map_rows(texts.join(known, "doc_id").select("doc_id", "text", "class"),
                        "features array<double>, class int", make_features)
    folder = run_dir(docs.sparkSession, "mixing-examples")
    shared = Shared(docs.sparkSession, classifier.fit(materialize(examples, folder), len(domains), WIDTH))

    def make():
        def apply(ids, found):
            found = [t or b"" for t in found]
            return {"doc_id": ids, "n_tokens": [len(t.split()) for t in found],
                    "posteriors": shared.value.posteriors(np.stack([features(t) for t in found])).tolist()}
        return apply

    return map_rows(texts, "doc_id long, n_tokens long, posteriors array<double>", make)


def _rate(moves: list[np.ndarray], posteriors: Column) -> Column:
    """A document's rate after all moves so far: from 1, each step adds the move along its posteriors, down to 0."""
    rate = F.lit(1.0)
    steps = F.array(*[F.array(*[F.lit(float(x)) for x in move]) for move in moves]) if moves else None
    if steps is None:
        return rate
    along = lambda move: F.aggregate(F.zip_with(move, posteriors, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    return F.aggregate(steps, rate, lambda r, move: F.greatest(F.lit(0.0), r + along(move)))


def fit_rates(memberships: DataFrame, targets: list[float]) -> DataFrame:
    """Adds `rate` to `memberships(n_tokens, posteriors, ...)`, so that domains get `targets` as shares of all tokens.

    This is projected gradient descent on the squared gap between expected and
    wanted tokens of each domain, over one rate of 0 or more for each document.
    The gap is measured in units that make a step of 1 safe. A step needs only
    the domains' totals, which one aggregation gives, and each document can
    work out its rate from the steps so far. The total number of tokens stays.
    If no rates reach the targets, the rates come as near as they can. Without
    targets all rates are 1.
    """
    if not targets:
        return memberships.withColumn("rate", F.lit(1.0))
    size = range(len(targets))
    member = [F.col("posteriors")[i] for i in size]
    sums = memberships.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)),
                           *[F.coalesce(F.sum(F.col("n_tokens") * member[i] * member[j]), F.lit(0.0))
                             for i in size for j in size]).first()
    tokens, gram = float(sums[0]), np.array(sums[1:], float).reshape(len(targets), -1)
    wanted = tokens * np.array(targets, float) / sum(targets)
    inverse = np.linalg.pinv(gram, rcond=1e-9)
    moves: list[np.ndarray] = []
    gaps: list[float] = []
    while tokens:
        rated = memberships.withColumn("rate", _rate(moves, F.col("posteriors")))
        found = np.array(rated.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * m) for m in member]).first(), float)
        gaps.append(np.abs(found - wanted).max())
        if gaps[-1] <= CLOSE * tokens or len(gaps) > PATIENCE and gaps[-1] > gaps[-1 - PATIENCE] / 2:
            break
        moves.append(inverse @ (wanted - found))
    return memberships.withColumn("rate", _rate(moves, F.col("posteriors")))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """(doc_id, n_tokens, posteriors, rate, copies) of every row.

    `targets` gives each domain's wanted share of the tokens, and
    `labelled(doc_id, domain)` the documents whose domain is known. `rate` is
    how often a document should occur on average. `copies` is the rate rounded
    up or down by a draw that depends on doc_id alone, so a run can be repeated.
    A text without words has copies as its rate says but adds no tokens; a null
    text counts as empty. Repeated rows are drawn alike. Other columns are ignored.
    """
    domains = sorted(targets)
    folder = run_dir(docs.sparkSession, "mixing")
    members = materialize(domain_posteriors(docs, labelled, domains), f"{folder}/members")
    draw = F.pmod(F.xxhash64(F.lit("copies"), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    return fit_rates(members, [targets[d] for d in domains]) \
        .withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
