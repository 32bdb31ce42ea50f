import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, h1 long"

#: Made-up rows that operators have to survive: nulls, blanks, repeats, no words, one long word, control characters.
ODD = ["", None, " \n\t ", "one", "one", "word " * 3000, "x" * 50_000, "\x0b\x0c\r", "...", "日本語 ñ É ß", "a\x1cb <|endoftext|>", "a,b. C!\n\na,b. C!"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null languages and sources, and a column whose name an operator uses itself."""
    rows = [(i, text, None if i % 2 else "en", None if i % 3 else "s", None, i) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
