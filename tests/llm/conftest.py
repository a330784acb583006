import pytest

# Rows every operator must take: null and blank texts, repeated rows, a text without words, a very long text.
ODD_TEXTS = [None, "", "  \n", "!!! ???", "one", "same words here again", "same words here again", "word " * 60_000, "É ß 漢字 \x00 \U0001f600"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with odd texts, nulls and columns whose names operators use themselves."""
    rows = [(i, t, None, None, 0, i, "x", [1], None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "!!! ???", "en", "a", 1, 1, "y", None, "z")] * 2
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, doc long, lang_pred string, secrets array<int>, cuts string"
    )


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
