import pytest

from riskloom.session import work_dir


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table from (doc_id, text) rows."""
    work_dir(spark)

    def build(texts, key="doc_id"):
        rows = list(enumerate(texts)) if isinstance(texts, list) else list(texts.items())
        return spark.createDataFrame(rows, f"{key} bigint, text string")

    return build
