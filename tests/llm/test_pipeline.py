"""The stages of the corpus pipeline on small made-up documents."""

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

FIRST = "The harbour was quiet in the morning and the boats lay still while gulls went over the grey water looking for bread."
OTHER = "Each recipe starts with flour, eggs and a little salt; the dough then rests for an hour before it is rolled out thin."
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 7) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, FIRST), (1, OTHER), (1, FIRST), (2, FIRST), (None, OTHER), (None, "Alone among the rows without an id, this text stays."), (5, None), (4, "")]
    kept = pipeline.drop_near_duplicates(spark, _docs(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == sorted([(1, FIRST), (1, OTHER), (0, rows[5][1]), (4, "")])


def test_short_and_repetitive_documents_go(spark):
    varied = [(i, " ".join(f"{w}{(i * k) % 97}" if k % 9 == 0 else w for k, w in enumerate((FIRST + " " + OTHER).split()))) for i in range(60)]
    docs = _docs(spark, varied + [(100, None), (101, "Too short."), (102, "again and again " * 30)])
    kept = {r.doc_id for r in pipeline.drop_low_quality(spark, docs, "").collect()}
    assert kept <= set(range(60)) and len(kept) > 50


def test_toxic_documents_go(spark, scratch):
    # "zorb" stands for an insult, made up for the test.
    docs = _docs(spark, [(i, f"{FIRST} number {i} " + ("you zorb, shut up you zorb" if i % 3 == 0 else "and so the day went on")) for i in range(300)])
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id % 3 for r in pipeline.drop_toxic(spark, docs, scratch).collect()} == {1, 2}


def test_every_document_is_packed(spark):
    packed = pipeline.pack(spark, _docs(spark, [(1, FIRST), (2, None), (2, None)]), "").collect()
    assert {r.doc_id for r in packed} == {1, 2}
    assert sum(r.length for r in packed if r.doc_id == 1) == next(r.doc_tokens for r in packed if r.doc_id == 1)
    assert [r.length for r in packed if r.doc_id == 2] == [1, 1]
