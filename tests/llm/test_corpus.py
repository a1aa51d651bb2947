"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_texts_stay_when_no_language_can_be_learned(spark):
    for lang in (None, "und"):
        rows = [(1, "a clean text", lang), (2, None, lang), (3, "12 !", lang), (4, "漢字", lang), (5, "", lang)]
        kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
        assert sorted(r.doc_id for r in kept) == [1, 4]


def test_one_row_of_each_near_duplicate_class_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0].upper()),  # repeated rows
            (2, texts[0]), (2, texts[1]),  # an id used again: one text is a copy, the other is not
            (3, texts[2]), (3, texts[3]), (4, texts[3]), (None, texts[3]), (None, "no id and no copy"), (None, "no id and no copy")]
    frame = spark.createDataFrame([(*row, "en") for row in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_near_copy(spark, frame, "").collect()
    assert sorted(((r.doc_id or 9, r.text.lower()) for r in kept)) == [
        (1, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[3]), (9, "no id and no copy")]
