"""Stages of the corpus pipeline on small tables with null and repeated ids."""

import random

import corpus_pipeline
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, lang string"


def kept(spark, stage, rows, scratch):
    """Ids and texts that a stage keeps. No text is labelled as toxic or not."""
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet", mode="overwrite")
    found = stage(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_documents_stay_if_no_language_is_known(spark, scratch):
    rows = [(1, prose(1), None), (None, prose(2), None), (3, "12 !", None), (4, None, None)]
    assert kept(spark, corpus_pipeline.language, rows, scratch) == sorted([(1, prose(1)), (None, prose(2))], key=str)


def test_text_in_no_language_goes(spark, scratch):
    # The last two texts are made up of random signs for this test.
    rng = random.Random(4)
    clean = [(k, prose(k), "en") for k in range(40)]
    noise = [(50, "".join(rng.choices("bcdfghjkqvxz", k=300)), "en"), (51, "x " + "".join(rng.choices("#%&@\u2603\u2606", k=300)), None)]
    texts = [text for _, text in kept(spark, corpus_pipeline.language, clean + [(k, text, None) for k, text, _ in noise], scratch)]
    assert sorted(texts) == sorted(text for _, text, _ in clean)


def test_one_row_of_each_text_stays_whatever_its_id(spark, scratch):
    a, b, c, d = (prose(k) for k in range(4))
    rows = [(None, a, None), (None, a, None), (None, b, None), (7, c, None), (7, c, None), (7, d, None)]
    expected = sorted([(None, a), (None, b), (7, c), (7, d)], key=str)
    assert kept(spark, corpus_pipeline.exact_dedup, rows, scratch) == expected
    assert kept(spark, corpus_pipeline.near_dedup, rows, scratch) == expected


def test_a_column_of_the_table_is_not_taken_for_the_key(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet", mode="overwrite")
    docs = spark.createDataFrame([(1, "same text", None, 5), (2, "same text", None, 6), (3, "other text", None, 5)], SCHEMA + ", row_key int")
    for stage in (corpus_pipeline.exact_dedup, lambda *x: corpus_pipeline.exact_dedup(x[0], written(corpus_pipeline.language(*x), scratch), x[2])):
        assert sorted((r.text, r.row_key) for r in stage(spark, docs, scratch).collect()) in ([("other text", 5), ("same text", n)] for n in (5, 6))


def written(docs, scratch):
    docs.write.parquet(f"{scratch}/written", mode="overwrite")
    return docs.sparkSession.read.parquet(f"{scratch}/written")


def test_toxic_documents_go(spark, scratch):
    # Texts and labels made up for this test.
    texts = [(k, prose(k, 30) + (" you vile dreadful fool" if k % 4 == 0 else ""), "en") for k in range(200)]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet", mode="overwrite")
    found = [row.doc_id for row in corpus_pipeline.toxicity(spark, spark.createDataFrame(texts, SCHEMA), scratch).collect()]
    assert sorted(found) == [k for k in range(200) if k % 4]


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, scratch):
    clean = [(k, prose(k), "en") for k in range(60)]
    near = clean[0][1] + " one word more"
    copies = [(100, clean[3][1], "en"), (101, near, "en"), (102, "12 !", None), (103, None, "en")]
    spark.createDataFrame(clean + copies, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    kept = {row.doc_id for row in packed.collect()}
    assert len(kept) == 60 and kept >= set(range(1, 60)) - {3} and len(kept & {0, 101}) == 1 and len(kept & {3, 100}) == 1
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet", mode="overwrite")
    assert corpus_pipeline.run(spark, scratch).count() == 0
