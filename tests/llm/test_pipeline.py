"""The whole pipeline over a small corpus: copies, passages and benchmark items go, clean documents stay."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_run(spark, tmp_path):
    rng = np.random.default_rng(9)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 10**7, n)]
    item, shared = words(40), words(60)
    texts = {i: words(80) for i in range(60)}
    texts |= {60: texts[0], 61: texts[1][:-1], 62: words(30) + item + words(30), 63: shared + words(50), 64: shared + words(50), 65: ["no"] * 50}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", len(" ".join(t))) for i, t in texts.items()] + [(70, None, None, None, None)], columns)
    # Further columns with names that the stages use themselves.
    for name in ("found_id", "cut_id", "left_text", "chosen_id", "domain", "copies", "root"):
        docs = docs.withColumn(name, F.lit("own"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) == set(range(60)) | {63, 64}
    assert left[64].split() == texts[64][60:] and left[63].split() == texts[63]
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.where("copies > 0 and domain = 'prose' and found_id = 'own'").count() == mixed.count() > 0
