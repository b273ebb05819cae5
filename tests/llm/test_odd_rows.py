"""Every operator gives one defined row for each odd row, and none for an empty table."""

import pytest
from pyspark.sql import functions as F

from aircask.llm import (credentials, exact_dedup, language_model, mixing, simhash, site_quality, token_codec,
                         token_count, topk, toxicity)
from aircask.llm.bpe import tokenizer_json

N_ROWS = 13


def in_languages(docs):
    return docs.select("doc_id", F.col("lang").alias("domain"))


OPERATORS = {
    "near duplicates": lambda docs, labels: simhash.near_duplicates(docs),
    "encoding": lambda docs, labels: token_codec.encode(docs, tokenizer_json(None, "byte_bpe_50k.json")),
    "token counts": lambda docs, labels: token_count.count_tokens(docs, tokenizer_json(None, "word_bpe_49k.json")),
    "quality": lambda docs, labels: site_quality.site_quality(docs, labels, F.col("source"), F.col("lang")),
    "toxicity": lambda docs, labels: toxicity.toxicity(docs, labels),
    "mixing": lambda docs, labels: mixing.mix(docs, in_languages(docs), {"en": 2.0, "de": 1.0}),
    "exact duplicates": lambda docs, labels: exact_dedup.exact_duplicates(docs),
    "credentials": lambda docs, labels: credentials.find_credentials(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(odd_docs, no_docs, labels, name):
    found = OPERATORS[name](odd_docs, labels).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd_docs.select("doc_id").collect())
    assert len(found) == N_ROWS
    assert OPERATORS[name](no_docs, labels).collect() == []
    assert len(OPERATORS[name](odd_docs, labels.limit(0)).collect()) == N_ROWS


def test_language_model_scores_rows_of_one_id_together(odd_docs, no_docs):
    found = language_model.score(odd_docs, language_model.train(odd_docs)).collect()
    assert len(found) == 10 and all(r.score <= 0 for r in found)
    assert {r.doc_id: r.n_tokens for r in found}[3] == 2 + 2 + 3
    unlearnt = language_model.train(no_docs)
    assert language_model.score(no_docs, unlearnt).collect() == []
    assert all(r.n_known == 0 for r in language_model.score(odd_docs, unlearnt).collect())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.5, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, None), (7, []),
            (None, [1.0, 1.0]), (8, [1e9, 1e9]), (9, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.top_k(vectors, vectors.where("vec_id in (1, 3, 8)"), 2)
    big = 64 * 10**9
    assert sorted(map(tuple, found.collect())) == [(1, 1, 8, 64 * big), (1, 2, 2, 2048), (8, 1, 1, 64 * big), (8, 2, 2, 64 * big)]
    assert topk.top_k(vectors.limit(0), vectors, 2).collect() == []
