"""Language models against brute-force sums over segmentations and held-out accuracy."""

import math
import os

import pytest

from gridbias.llm import language, queries
from gridbias.llm.tokens import tokenizer_path


def all_cuts(word, pieces, other):
    """Sum over every segmentation, written out."""
    if not word:
        return 1.0
    ways = [(word[:n], pieces.get(word[:n], other if n == 1 else 0.0)) for n in range(1, len(word) + 1)]
    return sum(p * all_cuts(word[len(w):], pieces, other) for w, p in ways if p)


def test_forward_sums_all_segmentations():
    pieces = ["a", "ab", "b", "ba", "aba", "▁", "▁a"]
    model = language.PieceModel(["x", "y"], pieces)
    model.fit([(0, "abab", 3), (1, "baba", 2), (1, "caa", 1)])
    for word in ("a", "abab", "babac", "zz"):
        scores = model.word_scores([word])[0]
        for k in (0, 1):
            table = {p: model.probability[i, k] for p, i in model.index.items()}
            assert math.isclose(scores[k], math.log(all_cuts("▁" + word, table, model.probability[-1, k])), rel_tol=1e-9)
    assert model.predict(["x" * 5000])[0][0] in ("x", "y")


def test_words_are_learned_to_their_end_and_unlearned_scripts_keep_a_score():
    pieces = ["a", "b", "c", "▁"]
    model = language.PieceModel(["x", "y"], pieces)
    model.fit([(0, "a" * 70 + "b" * 70, 40), (1, "a" * 70 + "c" * 70, 40)])  # they differ only after 70 letters
    assert model.predict(["bb", "cc"])[0][0] == "x" and model.predict(["cc"])[0][0] == "y"
    model.fit([(0, "ab", 10 ** 7), (1, "ac", 10 ** 7)])
    for text in ("ab " * 5 + "ก" * 60, "中" * 3000, "ac " + "ก" * 100_000):
        found, score = model.predict([text])[0]
        assert found in ("x", "y") and 0 < score <= 1, text[:20]


def test_held_out_accuracy_and_odd_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = queries.predicted_languages(spark, folder).join(docs, "doc_id").where("held_out AND text IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    model = language.fit_languages(docs, tokenizer_path("piece_bpe_32k.model"), most=20)
    # Made-up rows with odd texts and columns named like the result's.
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 ½ !?", "x"), (4, "日本", "x"), (5, "the the", "x")],
                                "doc_id long, text string, score string")
    got = {r.id: r for r in language.identify_languages(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[1].score == 0
    assert got[4].lang_pred in model.languages and got[5].lang_pred == "en" and 0 < got[5].score <= 1


@pytest.mark.parametrize("rows", [[], [(1, "text", None)]])
def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, tokenizer_path("piece_bpe_32k.model"))
    assert [r.lang_pred for r in language.identify_languages(docs, model).collect()] == ["und"] * len(rows)
