import os
import sys

import pytest

# Python workers import the package too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, ROOT)

# Extra columns carry names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, source string, n long, text_sha256 string, score double, version int"


@pytest.fixture
def docs_of(spark):
    def make(texts, ids=None, sources=None):
        ids = ids or list(range(1, len(texts) + 1))
        sources = sources or [None] * len(texts)
        return spark.createDataFrame([(i, t, s, 7, "x", None, None) for i, t, s in zip(ids, texts, sources)], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
