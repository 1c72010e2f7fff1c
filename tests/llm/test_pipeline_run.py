"""The corpus pipeline from end to end; all texts, labels and addresses are made up for the tests."""

import random

import corpus_pipeline
from tidewatch.llm import packing

DRAW = random.Random(8)
GOOD = [" ".join(DRAW.choices("river stone meadow winter garden bridge".split(), k=80)) + f" no {i}" for i in range(60)]
POOR = ["click " * 40 + f"buy {i}" for i in range(60)]
COPIES = [GOOD[0], GOOD[1].replace(" ", "\n"), f"Write to {GOOD[2]} someone@example.org"]


def test_one_of_each_good_text_is_packed(spark, docs_of, tmp_path):
    root = str(tmp_path)
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs_of(GOOD + POOR + COPIES, range(123)).write.parquet(f"{root}/documents.parquet")
    places = {}
    found = set()
    for r in corpus_pipeline.run(spark, root).collect():
        found.add(r["doc_id"])
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found <= set(range(60)) | {122} and len(found) >= 50
    for pieces in map(sorted, places.values()):
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        assert sum(n for _, n in pieces) <= packing.CAPACITY


def test_stages_keep_one_of_each_text_without_ids(spark, docs_of, tmp_path):
    docs = docs_of(GOOD + COPIES, [None] * 63)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = [r["text"] for r in docs.collect()]
    assert len(set(kept)) == len(kept) >= 55 and not any("someone@example.org" in t for t in kept)
