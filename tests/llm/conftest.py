import pytest

#: Made up for the tests: nulls, an empty text, repeated rows, ties, a long text without spaces.
ODD_ROWS = [
    (1, "One line of plain text that is long enough to count.\nshort\n", "en", "a"),
    (1, "One line of plain text that is long enough to count.\nshort\n", "en", "a"),
    (2, "one line of plain text that is long enough to count.\nSHORT\n", "en", "a"),
    (3, "", "en", None),
    (4, None, None, "b"),
    (None, "a row without an id", "de", "b"),
    (5, "x" * 70_000, "en", "b"),
    (6, " \n\t ", "en", "b"),
    (7, "Grüße, 𝄞 and naïve words; mail ann@example.com or +1 (555) 555-0100.", "de", "b"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


@pytest.fixture(scope="session")
def clashing(odd_documents):
    """The odd rows with more columns, named like columns that the operators make or use."""
    names = ["ids", "code", "component", "n", "print", "kept", "score", "start", "h", "part", "line", "gone", "value"]
    return odd_documents.selectExpr("*", *[f"'{n}' as {n}" for n in names])
