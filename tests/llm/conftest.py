import pytest


@pytest.fixture
def odd_documents(spark):
    """Made-up documents with nulls, white space only, repeated rows and ids, ties, and a very long text."""
    long_text = " ".join(f"word{n % 977} next{n % 13}" for n in range(60_000))
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank today"),
        (2, "The quick brown fox jumps over the lazy dog near the river bank today"),
        (3, "the quick  brown fox jumps over the lazy dog near the river bank\ttoday\n"),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, long_text),
        (7, long_text),
        (7, "another text with the same id"),
        (None, "a text without an id"),
        (None, None),
        (8, "TheQuick brown fox"),
        (9, "Thequick brown fox"),
        (10, "naïve café 漢字 😀 text"),
    ]
    return spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, part long")
