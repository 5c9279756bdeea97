import os
from pathlib import Path

import pytest

import spendcrawl


@pytest.fixture(scope="session", autouse=True)
def _workers_find_the_package():
    """Python workers started by Spark import the package from where the tests do."""
    root = str(Path(spendcrawl.__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))


@pytest.fixture
def documents(spark):
    def build(rows):
        """Documents from (doc_id, text, source) rows, with a column that has an awkward name."""
        schema = "doc_id long, text string, source string, lang string, n_chars long, size string, item string"
        return spark.createDataFrame([(i, t, s, "en", len(t or ""), "x", None) for i, t, s in rows], schema)

    return build
