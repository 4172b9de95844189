import os

import corpus_pipeline


def test_stages_take_effect(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        docs = after.checkpoint()
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] > rows[3] == rows[4] > rows[0] / 2
    assert docs.where("text LIKE '%@mail%'").isEmpty() and not docs.where("text LIKE '%[EMAIL]%'").isEmpty()
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
