"""The pipeline over one small folder: every stage acts on what the one before kept."""

import os
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from congregate.llm.stored import written


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages_pass_documents_on(spark, data_dir, size):
    import corpus_pipeline

    folder = f"{data_dir}/{size}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, None
    for _, stage in corpus_pipeline.STAGES:
        before = docs
        docs = written(stage(spark, docs, folder), "stage")
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now and (ids is None or now <= ids)
        ids = now
        if stage is not corpus_pipeline.encode:
            assert docs.columns == columns
    assert docs.count() == before.count()
    assert before.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0


def test_each_stage_decides_row_by_row(spark, tmp_path):
    """Texts and the credential are made up; every stage meets rows without a doc_id and ids that several rows share."""
    import corpus_pipeline

    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("aeioulnrst"), 5)) for _ in range(500)]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    item = say(30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {name: say(60) for name in ("clean", "shares id", "copied", "repeated", "secret", "no id")}
    texts["secret"] += " password = hunter22x"
    texts["leak"] = say(9) + " " + item
    rows = [(1, "clean"), (2, "leak"), (2, "shares id"), (None, "leak"), (4, "copied"), (3, "copied"), (None, "copied"),
            (5, "repeated"), (5, "repeated"), (6, "secret"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, texts[t], "xx", "made up", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = {}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = written(stage(spark, docs, str(tmp_path)), "stage")
        found[name] = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    named = lambda *kept: sorted(((i, texts[t]) for i, t in kept), key=str)
    unique = [(1, "clean"), (2, "shares id"), (3, "copied"), (5, "repeated"), (6, "secret"), (None, "no id")]
    assert found["near-duplicate removal"] == named(*unique, (2, "leak"))
    assert found["benchmark decontamination"] == named(*unique)
    texts["secret"] = texts["secret"].replace("password = hunter22x", "[SECRET]")
    assert found["secret masking"] == named(*unique)
