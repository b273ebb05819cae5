"""Spelling variants, phrases and packed sequences against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aircask.llm import collocations, packing, spelling
from aircask.llm.bpe import tokenizer_json

DOCS = "doc_id long, text string, lang string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[i + (len(a) == len(b)):] == b[i + 1:])


def variants(texts, shortest, least, ratio):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(LOWER)] if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), counts[form[w]] if w in form else 0) for w, n in counts.items())


def spelt(docs, **options):
    rows = spelling.spelling_variants(docs, **options).collect()
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows)


def test_spelling_variants_equal_comparing_all_words(spark):
    draw = random.Random(1)
    words = ["".join(draw.choice("abcé") for _ in range(draw.randint(4, 8))) for _ in range(150)]
    often = [w for i, w in enumerate(words) for _ in range(draw.choice([1, 2, 5, 40]))]
    texts = [" ".join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(often, k=60)) for _ in range(150)]
    texts += ["abcabcaa, " * 2000 + "abcabcab;" * 150 + "abcabcbb;" * 3, None, "", "ÉÉÉÉ×÷ éééé×÷"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    found = spelt(docs, shortest=4, least=2, ratio=3)
    assert found == variants(texts, 4, 2, 3)
    assert {r[0]: r[2] for r in found}["abcabcbb"] == "abcabcaa"  # over two links
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, ratio=1)


def test_spelling_variants_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 150")
    assert spelt(docs) == variants([r.text for r in docs.collect()], 7, 2, 10)


def test_spelling_of_odd_rows(odd_docs, no_docs):
    assert spelling.spelling_variants(no_docs).collect() == []
    assert spelt(odd_docs, shortest=3) == variants([r.text for r in odd_docs.collect()], 3, 2, 10)


def phrases(rows, least, best):
    """The contents of `collocations`, counted in plain Python."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        kept = []
        for p, a in often.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("partitions", [8, 40])
def test_collocations_equal_counting_all_phrases(spark, sf001, partitions):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    wanted = phrases([(r.text, r.lang) for r in docs.collect()], 10, 300)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that phrases span several partitions
    try:
        assert sorted(map(tuple, collocations.collocations(docs, 10, 300).collect())) == wanted
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_collocations_of_odd_rows(spark, odd_docs, no_docs):
    assert collocations.collocations(no_docs).collect() == []
    rows = [(r.text, r.lang) for r in odd_docs.collect()] + [("the same pair " * 50, "en"), ("New York!\tnew york\x0bNEW  YORK" * 20, None)]
    docs = spark.createDataFrame([(0, t, lang) for t, lang in rows], DOCS)
    assert sorted(map(tuple, collocations.collocations(docs, 5).collect())) == phrases(rows, 5, 2000)


def test_parts_of_sorted_phrases_add_up():
    draw = np.random.default_rng(2)
    table = draw.integers(0, 4, (3000, 4))
    table[np.cumsum(table == 0, axis=1) > 0] = 0
    n = draw.integers(1, 3, 3000)
    order = np.lexsort(table.T[::-1])
    wanted, found = Counter(), Counter()
    for row, count in zip(table.tolist(), n.tolist()):
        wanted.update({tuple(row[:k]): count for k in (2, 3, 4) if row[k - 1]})
    for part in np.array_split(order, 7):  # neighbouring ranges, as tasks get them
        def emit(row, length, count):
            found[tuple(columns[i][row] for i in range(length))] += count
        columns = list(table[part].T)
        collocations.sort_phrases(columns, n[part], 60, emit)
    assert {p: c for p, c in found.items() if c >= 60} == {p: c for p, c in wanted.items() if c >= 60}


def packed_rows(docs, size, at_once=packing.ITEMS_AT_ONCE):
    content = tokenizer_json(None, "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, content, size), size, at_once)


@pytest.mark.parametrize("size,at_once", [(2048, 50_000), (2048, 100), (300, 70)])
def test_packed_sequences_hold_every_token_once(spark, sf001, size, at_once):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    tokenizer = Tokenizer.from_str(tokenizer_json(None, "byte_bpe_50k.json"))
    packed = packed_rows(docs, size, at_once).cache()
    pieces, whole, places = packed.collect(), defaultdict(dict), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= size and (r.piece == 0 or r.length == size)
        whole[r.doc_id][r.start] = ids
        places[r.sequence_id].append((r.offset, r.length, r.ids))
    for r in docs.collect():
        ids = np.concatenate([p for _, p in sorted(whole[r.doc_id].items())]).tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert len(whole[r.doc_id]) == -(-len(ids) // size)
    for parts in places.values():
        ends = np.cumsum([length for _, length, _ in sorted(parts)])
        assert [o for o, _, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= size
    least = -(-sum(r.length for r in pieces) // size)
    assert len(places) <= least * 1.01 + 1
    made = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert made == {s: b"".join(bytes(ids) for _, _, ids in sorted(parts)) for s, parts in places.items()}


def test_packing_items_that_never_share(spark):
    items = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(600).alias("length"), F.lit("x").alias("bin"))
    found = packing.pack(items, 1000, at_once=100)
    assert found.columns == ["doc_id", "length", "bin", "sequence_id", "offset"]
    assert found.select("sequence_id").distinct().count() == 5000 == found.where("offset = 0").count()


def test_packing_odd_rows(spark, odd_docs, no_docs):
    assert packed_rows(no_docs, 2048).collect() == []
    found = packed_rows(odd_docs, 2048).collect()
    assert sum(r.piece == 0 for r in found) == odd_docs.count()
    for length in (0, 11, None):
        with pytest.raises(ValueError):
            packing.pack(spark.createDataFrame([(length,), (3,)], "length int"), 10)


def test_tokens_of_every_kind_of_character():
    content = tokenizer_json(None, "byte_bpe_50k.json")
    encoder, tokenizer = packing.encoding(content), Tokenizer.from_str(content)
    texts = ["".join(chr(c) + "a1! "[c % 4] for c in range(start, start + 256)) for start in range(0, 0x34000, 256)
             if not 0xD800 <= start < 0xE000] + [" <|endoftext|>x<|endoftext", "a" * 3000]
    for text, wanted in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert encoder.encode(text, allowed_special="all") == wanted.ids
