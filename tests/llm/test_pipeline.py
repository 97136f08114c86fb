"""The whole preparation of a small made-up corpus, from its tables to training sequences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from churnwise.session import materialize


def test_every_stage_takes_effect(spark, tmp_path):
    # Invented texts: random words, some with insults, some copied or nearly copied.
    words = random.Random(3)
    vocabulary = ["".join(words.choices("abcdefghiklmnoprstu", k=6)) for _ in range(400)]
    texts = {i: " ".join(words.choices(vocabulary, k=80)) for i in range(240)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:
        texts[i] += " idiot scum moron worthless"
    texts[1001] = texts[1]
    texts[1002] = texts[2].replace(" ", "  ")
    texts[1003] = texts[3] + " ending"
    texts[1005] = None
    rows = [(i, t, "en", "web" if i % 3 else "books", None if t is None else len(t)) for i, t in texts.items()]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    (spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(240)], "doc_id long, quality int, toxic int")
     .write.parquet(f"{tmp_path}/labels.parquet"))

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), "pipeline-test")
        kept.append({r["doc_id"] for r in docs.select("doc_id").distinct().collect()})
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    clean = set(texts) - toxic
    assert kept[0] == clean
    assert kept[1] == clean - {1001, 1002}
    assert kept[2] in (clean - {1001, 1002, 1003}, clean - {1001, 1002, 3})
    assert kept[3] <= kept[2] and len(kept[3]) > 0.5 * len(kept[2]) and kept[4] == kept[3]

    lengths = docs.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert lengths.where("filled > 1024 or filled <> end").count() == 0
