"""Operators against brute force, exact round trips and held-out labels, on small tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aircask.llm import (credentials, exact_dedup, language_model, mixing, simhash, site_quality, token_codec,
                         token_count, topk, toxicity)
from aircask.llm.bpe import tokenizer_json
from aircask.llm.components import connected_components

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(500, 600)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert dict(map(tuple, found.collect())) == groups(linked, [x for x in links if x[0] != x[1]])


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_close_fingerprints_are_all_found(spark, max_bits):
    draw = random.Random(max_bits)
    values = {draw.getrandbits(64) for _ in range(150)}
    values |= {v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 7))) for v in list(values) for _ in range(4)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_encoding_equals_the_tokenizers_library(docs):
    content = tokenizer_json(None, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = token_codec.encode(docs, content)
    for r in encoded.collect():
        assert r.ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
    assert {r.doc_id: r.text for r in token_codec.decode(encoded, content).collect()} == texts


def test_encoding_of_made_up_words():
    content = tokenizer_json(None, "byte_bpe_50k.json")
    draw = random.Random(3)
    texts = ["".join(draw.choice("aabethin 's\n1=-é") for _ in range(draw.randint(0, 90))) for _ in range(3000)]
    texts += ["a" * 3000, " <|endoftext|>x<|endoftext|>", "<|endoftext|", "=" * 500]
    wanted = Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)
    assert [e.tolist() for e in token_codec.Codec(content).encode(texts)] == [w.ids for w in wanted]


def test_token_counts_equal_the_tokenizers_library(docs):
    content = tokenizer_json(None, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(content)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in token_count.count_tokens(docs, content).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
    count = token_count.token_counter(content)
    for text in ["ΣΑΣ it's IT'S 12 <|endoftext|>a <|startoftext|>", "é İ", "a" * 2000, "\x1c\x85​"]:
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_all_characters_are_cut_as_the_tokenizers_library_cuts_them(name):
    content = tokenizer_json(None, name)
    library = Tokenizer.from_str(content)
    texts = ["".join(f"a{c}1{c}({c} " for c in map(chr, range(start, start + 64))) for start in range(0, 0x40000, 64) if not 0xD800 <= start < 0xE000]
    wanted = [w.ids for w in library.encode_batch(texts, add_special_tokens=False)]
    if name.startswith("byte"):
        assert [e.tolist() for e in token_codec.Codec(content).encode(texts)] == wanted
    else:
        count = token_count.token_counter(content)
        different = [hex(ord(t[1])) for t, w in zip(texts, wanted) if count(t) != len(w)]
        assert different == []


@pytest.mark.parametrize("key_digits", [64, 1])
def test_exact_duplicates_for_any_length_of_key(docs, key_digits):
    same = {}
    for r in docs.collect():
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    expected = sorted((i, min(ids), len(ids), i == min(ids)) for ids in same.values() for i in ids)
    assert sorted(tuple(r)[:4] for r in exact_dedup.exact_duplicates(docs, key_digits).collect()) == expected


def test_seen_texts_are_remembered_between_runs(spark):
    from aircask.session import run_dir

    seen = exact_dedup.SeenTexts(spark, run_dir(spark, "seen-test"))
    for rows in ([(5, "a", "x"), (6, "b", "x")], [(2, "a", "y"), (9, "b", "y"), (9, "c", "y")]):
        seen.add(spark.createDataFrame(rows, "doc_id long, digest string, located string"))
    assert sorted(map(tuple, seen.entries().collect())) == [("a", 2, "y", 2), ("b", 6, "x", 2), ("c", 9, "y", 1)]


def test_top_k_equals_sorting_all_scores(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(0, 0.1, (300, 16)).astype("float32")
    vectors[::3][:, 4:] = 0.001  # sparse after scaling
    vectors[7] = vectors[8]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(float) * 64).astype(int)
    expected = []
    for q in range(0, 300, 20):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-int(whole[q] @ whole[i]), i))[:20]
        expected += [(q, rank + 1, i, int(whole[q] @ whole[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, topk.top_k(table, table.where("vec_id % 20 = 0"), 20).collect())) == expected


def test_credentials(spark):
    # All secrets here are made up for the test.
    key, access = "aB3" * 13 + "x", "AKIA" + "Z9" * 8
    texts = ["password=token=abcdef Secret: 'abc' api_key = \"" + "q" * 6 + '"', f"é {access} then {key} at https://host/x",
             f"{key} alone, see https://host/x", "0123456789abcdef" * 2 + " AKIA12", f"{access}{' ' * 400}{key}"]
    found = {r.doc_id: r.spans for r in credentials.find_credentials(
        spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert found[0] == "assign:0:21,assign:36:53"
    assert found[1] == "access:2:22,key:28:68,endpoint:72:86"
    assert (found[2], found[3], found[4]) == ("", "hex:0:32", "access:0:20")


def spans_of(spark, *texts):
    found = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    return [r.spans for r in sorted(found, key=lambda r: r.doc_id)]


def test_address_that_ends_in_its_credential(spark):
    # The credential is made up for the test.
    assert spans_of(spark, "see https://host/v1?api_key=abcdef123456") == ["endpoint:4:40,assign:20:40"]


def test_bare_keys_beside_punctuation(spark):
    # All secrets here are made up for the test.
    key, access = "aB3" * 13 + "x", "AKIA" + "Z9" * 8
    assert spans_of(spark, f"{access} AWS_SECRET_ACCESS_KEY={key}", f"{access} {key}.", f"{access} {key}==",
                    f"{access} {key}x", f"{access} token={key}.{key}") \
        == ["access:0:20,key:43:83", "access:0:20,key:21:61", "access:0:20,key:21:61", "access:0:20",
            "access:0:20,assign:21:108"]


def test_long_values_near_an_address(spark):
    # The token is made up for the test.
    assert spans_of(spark, f"token={'aB3.' * 250} https://host/x") == ["assign:0:1006,endpoint:1007:1021"]


def test_backoff_probabilities_add_up(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(15)]
    texts = [" ".join(draw.choice(words[:draw.randint(1, 15)]) for _ in range(draw.randint(0, 25))) for _ in range(90)]
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), DOCS), share=0.02)
    often, pairs = model.frequent, {r.key: r.log for r in model.pairs.collect()}
    assert len(often.pairs) and pairs and model.words.count()
    pairs |= dict(zip(often.pairs.tolist(), often.pair_log.tolist()))
    # The count and the backoff weight of each word, by its code.
    known = {2 * i: (int(n), w) for i, (n, w) in enumerate(zip(often.counts, often.backoff))}
    known |= {r.key: (r.n, r.log) for r in model.words.collect()}
    assert len(known) == 16 == often.distinct
    codes = np.array(list(known))
    for before, (_, weight) in known.items():
        keys = language_model.pair_keys(np.full(len(codes), before), codes).tolist()
        total = sum(10 ** (weight + pairs.get(k, 0)) * (n + 1) / often.room for k, (n, _) in zip(keys, known.values()))
        assert total + 10 ** weight / often.room == pytest.approx(1, abs=1e-9)


def test_pairs_of_rare_words_are_learnt(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choice("abcdefgh") for _ in range(3000)) for _ in range(100)]
    texts += ["rare pair", "rare pair", "other twin", "other twin"]
    for share in (1e-6, 1e-4):  # by memory and by joins
        model = language_model.train(spark.createDataFrame(list(enumerate(texts)), DOCS), share=share)
        found = language_model.score(spark.createDataFrame([(0, "rare pair"), (1, "rare twin")], DOCS), model).collect()
        scores = {r.doc_id: r.score for r in found}
        assert scores[0] > scores[1] + 1


def test_model_beats_single_words_on_held_out_text(docs):
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = language_model.score(docs.where(held), language_model.train(docs.where(~held)))
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert base < score < 0


def test_quality_on_held_out_labels(spark, sf001, docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    judged = site_quality.site_quality(docs, labels.where(~held), F.col("source"), F.col("lang")) \
        .select("doc_id", "keep").join(labels.where(held), "doc_id")
    assert judged.agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_toxic_texts_on_held_out_labels(spark):
    draw = random.Random(6)
    text = lambda bad: " ".join(draw.choice(["calm", "river", "stone", "green", "walk"] + ["zorgling"] * 2 * bad) for _ in range(30))
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]  # the insult is made up for the test
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.toxicity(table.drop("toxic"), table.where("doc_id < 200").select("doc_id", "toxic")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in found)


def test_votes_equal_comparing_with_all_examples(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 400")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).where("doc_id % 2 = 0")
    texts, toxic = {r.doc_id: r.text or "" for r in docs.collect()}, dict(map(tuple, labels.collect()))

    def terms(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        return Counter(words) + Counter(w[:k] + "-" for w in words for k in (4, 6) if len(w) > k)

    counted = {i: terms(t) for i, t in texts.items()}
    frequency = Counter(t for c in counted.values() for t in c)
    known = {t for i in toxic for t in counted[i]}
    vectors = {i: {t: (1 + math.log(n)) * math.log(1 + len(texts) / frequency[t]) for t, n in c.items() if t in known} for i, c in counted.items()}
    norm = {i: math.sqrt(sum(w * w for w in v.values())) or 1 for i, v in vectors.items()}

    def vote(i, examples):
        near = sorted((-sum(w * vectors[e].get(t, 0) for t, w in vectors[i].items()) / norm[i] / norm[e], e) for e in examples)
        near = near[:len(toxic) // toxicity.VOTING]
        total = -sum(c for c, _ in near)
        return (-sum(c * toxic[e] for c, e in near) / total if total else np.mean(list(toxic.values()))), [e for c, e in near[:5] if c < 0]

    curve = toxicity.calibrated(np.array([vote(i, toxic.keys() - {i})[0] for i in toxic]), np.array(list(toxic.values())))
    found = toxicity.toxicity(docs, labels).collect()
    assert len(found) == len(texts)
    for r in found:
        share, near = vote(r.doc_id, toxic)
        assert r.score == pytest.approx(1 / (1 + math.exp(-curve[0] - curve[1] * share)), abs=1e-6) and r.neighbours == near


def test_beginnings_of_many_words_are_looked_up_once(monkeypatch):
    looked_up, digest = [], toxicity.xxhash.xxh64_intdigest
    monkeypatch.setattr(toxicity.xxhash, "xxh64_intdigest", lambda term: looked_up.append(term) or digest(term))
    words = [f"mutual{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    owner, _, n = toxicity.count_terms([" ".join(words), "mutualab mutualab", None], toxicity._Terms())
    assert sorted(looked_up) == sorted([*words, "mutu-", "mutual-"])
    assert np.bincount(owner, n).tolist() == [3 * 64, 3 * 2] and sorted(n[owner == 1]) == [2, 2, 2]


def test_words_of_ascii_texts_are_those_of_all_texts():
    text = "".join(map(chr, range(128))) + "It's 2 snake_case\x1cWORDS"
    assert toxicity._words(text) == toxicity._words(text + " é")[:-1] == re.findall("[a-z]+", text.lower())


@pytest.mark.parametrize("in_block", [20, 64, 1000])
def test_nearest_examples_equal_all_cosines(in_block):
    draw = np.random.default_rng(7)
    dense = draw.random((700, 30)) * (draw.random((700, 30)) < 0.2)
    dense[350:, :15] = dense[:350, 15:] = 0  # two kinds of texts
    dense[11] = dense[10]
    owner, term = np.nonzero(dense)
    vectors = toxicity.Vectors(700, owner, term, dense[owner, term])
    index, places = toxicity.Index(vectors, 30, in_block), np.arange(0, 700, 10)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    cosines, examples = index.nearest(vectors.rows(places), 9, places)
    for place, found, near in zip(places, cosines, examples):
        cosine = (dense @ dense[place]).round(9)
        cosine[place] = -1
        order = np.lexsort((np.arange(700), -cosine))[:9]
        assert found == pytest.approx(cosine[order], abs=1e-8)
        assert near[found > 0].tolist() == order[found > 0].tolist()


def test_blocks_that_cannot_be_nearer_are_skipped(monkeypatch):
    vectors = toxicity.Vectors(40, np.arange(40), np.arange(40) // 20, np.ones(40))
    index, scored = toxicity.Index(vectors, 2, 20), []
    cosines = toxicity.Block.cosines
    monkeypatch.setattr(toxicity.Block, "cosines", lambda block, queries: scored.append(queries.size) or cosines(block, queries))
    index.nearest(vectors.rows(np.arange(3)), 5)
    assert scored == [3]


def test_rates_reach_the_targets(spark):
    draw = np.random.default_rng(8)
    members = draw.dirichlet([0.3, 0.3, 0.3], 500)
    tokens = draw.integers(0, 1000, 500)
    table = spark.createDataFrame([(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(tokens, members))],
                                  "doc_id long, n_tokens long, posteriors array<double>")
    rated = mixing.fit_rates(table, [6.0, 3.0, 1.0]).orderBy("doc_id").toPandas()["rate"].to_numpy()
    assert (rated >= 0).all()
    assert (rated * tokens) @ members / tokens.sum() == pytest.approx([0.6, 0.3, 0.1], abs=1e-4)
