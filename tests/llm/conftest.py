"""Small corpora that the tests build themselves."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, licence int"


@pytest.fixture()
def corpus(spark):
    """Make a documents table from texts, with columns whose names the operators use themselves."""

    def build(texts, sources=None):
        rows = [(i, t, "en", (sources or ["s"] * len(texts))[i], len(t or ""), "extra", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
