import pytest

from podium.session import get_session

DOCS = "doc_id long, text string, lang string, source string, kept string, key int"


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", app="podium-tests", conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture
def odd_docs(spark):
    """Made-up documents with missing values, repeated rows and columns named like results."""
    long = " ".join(f"word{i % 997}x{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (5, "one"), (6, long), (7, "¡ÑÄ! 123 \x00 <|end|>"), (None, "no id"),
            (None, None)]
    return spark.createDataFrame([(i, t, None, None, "yes", 1) for i, t in rows], DOCS)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
