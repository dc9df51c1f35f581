"""Rows without an id and repeated rows pass through all stages, each once."""

import random

from corpus_pipeline import STAGES
from martlet.llm.scratch import stored


def test_null_ids_and_repeated_rows(spark, tmp_path):
    pick = random.Random(12)
    words = ["".join(pick.choices(["ri", "ver", "to", "wn", "an", "sel", "mo", "ta"], k=pick.randint(1, 4))) for _ in range(500)]
    prose = lambda n=150: " ".join(pick.choices(words, k=n))
    shared = prose(60)
    rows = [(i, prose()) for i in range(60)] + [(60, f"{shared} {prose()}")]
    rows += [(70, f"{prose()} {shared}")] * 5 + [(None, prose()) for _ in range(3)] + [(None, f"{prose()} {shared}")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.range(60).selectExpr("id as doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", prose())], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = []
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        ids = [r.doc_id for r in (docs if "text" in docs.columns else docs.where("start = 0")).select("doc_id").collect()]
        seen.append((ids.count(70), ids.count(None)))
        if name == "repeated text":
            assert docs.where("n_chars <> length(text)").count() == 0
            assert sum(shared[20:-20] in r.text for r in docs.collect()) == 1
    assert seen == [(5, 4), (1, 4), (1, 4), (1, 4), (1, 4)]
