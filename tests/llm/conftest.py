import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table, with a further column named like an operator's own."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, class_id string")

    return build
