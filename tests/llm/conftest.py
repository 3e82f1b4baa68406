import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table of documents, with columns whose names the operators use
    themselves. All texts in these tests are made up."""

    def make(rows, schema="doc_id long, text string"):
        df = spark.createDataFrame(rows, schema)
        return df.selectExpr("*", "1 as id", "'x' as size", "0 as node", "'y' as component_id", "2.5 as `kept`")

    return make
