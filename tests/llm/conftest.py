import pytest

# Made up for the tests: odd rows of a document table, with clashing extra columns.
LONG = " ".join(f"word{i % 701} text{i % 89}" for i in range(20_000))
ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "x", "en"),
    (2, "The quick  brown fox jumps over the lazy dog near the river bank today\n", "x", "en"),
    (2, "The quick  brown fox jumps over the lazy dog near the river bank today\n", "x", "en"),
    (3, None, None, None), (None, "no id here", "x", None), (5, "", "x", "en"), (6, " \n\t ", "x", "en"),
    (7, "\U0001F600 !!! 123", "x", None), (8, LONG, "x", "en"), (9, LONG + " end", "x", "en"), (10, "Été à Noël, où ça ?", "x", "fr")]
SCHEMA = "doc_id bigint, text string, score string, lang string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
