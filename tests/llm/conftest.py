import pytest


@pytest.fixture
def texts(spark):
    """A table of made-up documents: doc_id, text and any more columns."""
    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)
    return make
