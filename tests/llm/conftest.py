import pytest
from pyspark.sql import types as T

TEXTS = T.StructType([T.StructField(c, t) for c, t in (
    ("doc_id", T.LongType()), ("text", T.StringType()), ("lang", T.StringType()), ("source", T.StringType()), ("n_chars", T.LongType()),
    ("n", T.StringType()), ("node", T.StringType()), ("key", T.StringType()))])


@pytest.fixture()
def texts(spark):
    """Make a table of documents, with columns whose names the operators also use."""

    def make(rows):
        return spark.createDataFrame([(i, x, lang, f"s{i}", len(x or ""), "n", "node", "key") for i, x, lang in rows], TEXTS)

    return make
