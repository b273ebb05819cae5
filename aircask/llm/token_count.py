"""Token counts by byte-pair merging, without making token ids."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.llm.batches import Shared, map_rows
from aircask.llm.bpe import Vocabulary, word_cutter

# How the lower-case word vocabulary cuts normalised text into words; white space is dropped.
WORDS = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"
KEPT_WORDS = 400_000
# Recent capital letters, each with its small letter, that Python's own tables may lack.
CAPITALS = ["\ua7cb\u0264", "\ua7cc\ua7cd", "\ua7da\ua7db", "\ua7dc\u019b"]


def normalise(text: str) -> str:
    """Composed and lower-cased character by character, so that a final sigma is like any other."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    for capital, small in CAPITALS:
        text = text.replace(capital, small)
    return text.lower()


class _Counts(dict):
    """The number of tokens of each word met so far: its symbols less the merges that they allow."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        symbols = self.vocabulary.symbols(word.encode())
        count = self[word] = len(symbols) - self.vocabulary.merge(symbols)
        return count


def token_counter(tokenizer: str):
    """A function that gives the number of tokens of a text under a tokenizer file's content."""
    vocabulary, words = Vocabulary(tokenizer), word_cutter(WORDS)
    counts = _Counts(vocabulary)

    def count(text: str) -> int:
        if len(counts) > KEPT_WORDS:
            counts.clear()
        parts = vocabulary.split_specials(text)
        return len(parts) // 2 + sum(sum(map(counts.__getitem__, words(normalise(p)))) for p in parts[::2])

    return count


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, for the content of a lower-case word tokenizer file.

    Special tokens written out in a text count as one each. A null or empty
    text has 0 tokens. Rows with repeated or null ids stay; other columns than
    doc_id and text are ignored.
    """
    shared = Shared(docs.sparkSession, tokenizer)

    def make():
        count = token_counter(shared.value)
        return lambda ids, sizes, texts: {"doc_id": ids, "n_bytes": sizes, "n_tokens": [count(t or "") for t in texts]}

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return map_rows(docs.select(F.col("doc_id").cast("long"), size, "text"),
                    "doc_id long, n_bytes long, n_tokens long", make)
