import pytest

DOCS = "doc_id long, text string, lang string, fp string, row_key_ long"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from (id, text) pairs, with columns whose names operators also use."""

    def build(*rows):
        return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], DOCS)

    return build
