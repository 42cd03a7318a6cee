import random

import corpus_pipeline


def test_no_labels_keep_all_documents(spark):
    docs = spark.createDataFrame([(1, "some text here", None), (2, None, None)], "doc_id bigint, text string, lang string")
    assert corpus_pipeline.in_known_language(spark, docs, "").count() == 2


def test_one_document_of_each_group_and_other_texts_stay(spark):
    # Made-up texts; one id stands for two different texts, and one row has no id.
    rng = random.Random(8)
    a, b, c = (" ".join(f"w{rng.randint(0, 999)}" for _ in range(80)) for _ in range(3))
    rows = [(1, a), (5, a), (5, b), (5, b), (7, a + " end"), (None, c), (None, c)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, key int")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count(b) == 1 and texts.count(c) == 1 and sum(t.startswith(a) for t in texts) == 1 and len(texts) == 3
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_copies_of_one_text_are_not_drawn_together(spark, monkeypatch):
    from pyspark.sql import functions as F

    from grouse.llm import language

    # A third of all rows is one text: the sample that reaches the driver stays small.
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same words again").otherwise(F.concat(F.lit("words "), F.col("id"))).alias("text"), F.lit("en").alias("lang"))
    monkeypatch.setattr(language, "fit", lambda found, *options: len(found))
    assert 20 < language.learn(docs, sample=50) < 100
