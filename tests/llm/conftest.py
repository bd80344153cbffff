import os

import pytest

from loadwright.session import checkpoint_root, ship_package


@pytest.fixture(autouse=True)
def prepared(spark):
    checkpoint_root(spark)
    ship_package(spark)


@pytest.fixture()
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def make_docs(spark):
    """Documents with columns whose names the operators use themselves."""
    def make(rows):
        rows = [(i, text, "x", "x", "x") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, drops string, text_hash string, score string")
    return make
