"""The stages from raw documents to a training mixture, on rows whose ids are missing or repeated."""

import random
from collections import Counter

import corpus_pipeline


def test_rows_without_an_id_of_their_own(spark, scratch_dir):
    # All texts are made up for the test; "zog" is the toxic word.
    draw = random.Random(6)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]

    def text(*more):
        return " ".join([*draw.choices(words, k=30), *more])

    # About a third of the labels is held out, the others teach.
    learnt = [(i, text("zog") if i < 150 else text()) for i in range(300)]
    folder = f"{scratch_dir}/rows-without-ids"
    spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    twice, copied, other, near, alone = text(), text(), text(), text(), text()
    rows = [
        (None, text("zog")),
        (None, alone),
        (1000, twice),
        (1000, twice),
        (1001, copied),
        (1002, copied),
        (1002, other),
        (None, copied),
        (1003, near),
        (None, near + " end"),
        (1004, text("zog")),
        (1004, "a harmless text under the same id"),
    ]
    docs = spark.createDataFrame([(i, t, "en") for i, t in learnt + rows], "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        docs = corpus_pipeline.stage(stage(spark, docs, folder), "rows-without-ids")
    left = Counter((r["doc_id"], r["text"]) for r in docs.where("doc_id is null or doc_id >= 1000").collect())
    assert left == Counter([(None, alone), (1000, twice), (1001, copied), (1002, other), (1003, near), (1004, "a harmless text under the same id")])
    mixed = corpus_pipeline.mix_languages(spark, docs, folder)
    assert mixed.columns == ["doc_id", "text", "lang"]
