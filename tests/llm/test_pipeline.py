"""Every stage of the corpus pipeline on odd rows, and all of them on given documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: missing values, copies, near copies, repeated rows and a shared passage."""
    line = "a passage that is long enough to be found in more than one document "
    story = " ".join(f"word{i}" for i in range(300))
    texts = [None, "", "12 !", "Hello there", "Hello there", story, story + " end", line + "one", "two " + line, line, "日本", "x" * 20000]
    rows = [(i, t, "en" if i % 3 else None, None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")


def test_stages(spark, odd):
    docs, kept = odd, {}
    for name, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns
        kept[name] = sorted((r.doc_id if r.doc_id is not None else -1) for r in docs.collect())
    assert kept["language"] == [-1, 3, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert kept["exact_copies"] == [-1, 3, 5, 6, 7, 8, 9, 10, 11]
    assert -1 in kept["repeated_passages"]
    assert set(kept["near_copies"]) <= set(kept["exact_copies"]) - {6}  # 6 is 5 with one more word
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[8] == "two " and 9 not in texts
    packed = pipeline.pack_sequences(spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(texts)


def test_texts_without_a_letter_are_rejected_without_labels_too(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = [r.doc_id for r in pipeline.keep_languages(spark, unlabelled, "").collect()]
    assert sorted(i if i is not None else -1 for i in kept) == [-1, 3, 3, 4, 5, 6, 7, 8, 9, 10, 11]


def test_language_model_names_and_rejects_documents(spark):
    """Made-up documents in two languages; one text is the same in both, and some have no label."""
    german, english = "der hund und die katze sind nicht im haus", "the dog and the cat are not in this house"
    rows = [(i, f"{german} {i}", "de") for i in range(30)] + [(100 + i, f"{english} {i}", "en") for i in range(30)]
    rows += [(200, german, None), (201, english, None), (202, "12", None), (203, english, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in pipeline.keep_languages(spark, docs, "").collect()}
    assert len(found) == 63 and 202 not in found
    assert (found[200], found[201], found[203]) == ("de", "en", "de")
    three = docs.where("lang = 'de'").unionByName(docs.where("lang = 'de'").withColumn("lang", F.lit("nl"))) \
        .unionByName(docs.where("lang = 'de'").withColumn("lang", F.lit("da")))
    assert pipeline.keep_languages(spark, three, "").count() == 0  # three languages fit equally well


def test_no_documents(spark, odd):
    docs = odd.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_run_keeps_most_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.7 * total < pipeline.run(spark, folder).select("doc_id").distinct().count() < total
