import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"
TEXTS = [None, "", " \t\n", "one", "One  one", "one one", "the quick brown fox jumps over it", "é Σ 漢字 \x1c |", "word " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows that an operator must take: nulls, empty and very long texts, repeated rows and ids, names that operators use."""
    rows = [(i, t, "en" if i % 2 else None, None, None, 0.5, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[3], (3, "another text", None, "s", 1, None, None), (None, "one", None, None, None, None, None),
             (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    rows = [(3, 1, 0), (4, 0, 1), (5, 1, None), (6, None, 0), (None, 1, 1), (99, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
