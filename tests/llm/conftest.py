import pytest


@pytest.fixture
def documents(spark):
    """A table of documents from (id, text) pairs, with a column that an operator's own names clash with."""

    def build(*rows):
        return spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id bigint, text string, lang string, keep_id int")

    return build
