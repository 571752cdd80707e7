import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType


@pytest.fixture()
def documents(spark):
    """Make a documents table from texts or (id, text) pairs; ``kept`` and ``id`` clash with results' names."""

    def make(texts, partitions=3):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                             StructField("kept", StringType()), StructField("id", StringType())])
        return spark.createDataFrame([(*r, "k", None) for r in rows], schema).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of public tokenizer files")
    return folder
