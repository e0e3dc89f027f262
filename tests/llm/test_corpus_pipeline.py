"""All stages of the corpus pipeline on a small table with odd rows."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_texts_only(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one you were her all she there would their we him been has when who will more no if out so said what up its about into than them can only other new some could time these two may then do first any my now such like our over man me even most made after also did many before must through back years where much your way well down should because each just those people how too little state good very make world still own see men work long here between both life being under never day same another know while last might us great old year off come since against go came right used take three".split()
    text = lambda: " ".join(rng.choices(vocabulary, k=300)) + "."
    clean, copied, item = text(), text(), " ".join(rng.choices(vocabulary, k=20))
    # The credential is made up.
    rows = [(1, clean), (2, copied), (3, copied + " More."), (4, f"{text()} {item} {text()}"), (5, f"{text()} token=abcdefghijkl1 {text()}"),
            (6, None), (7, ""), (8, "too short")]
    docs = spark.createDataFrame([(i, t, "en", None, "x") for i, t in rows], "doc_id long, text string, lang string, spans string, row_key string")
    benchmark = spark.createDataFrame([(1, item), (2, "time"), (3, None)], "item_id long, text string")
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        benchmark.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/full").collect()} == {1, 2, 5}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["secret redaction"](spark, docs, f"{tmp_path}/full")
    assert kept.columns == docs.columns and "token=abc" not in " ".join(r.text or "" for r in kept.collect())
