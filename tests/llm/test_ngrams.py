"""The backoff model against one written out with dictionaries, and its sums against 1."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridbias.llm import ngrams, queries


def tokens(text):
    flat = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        flat = flat.replace(space, " ")
    return [w for w in flat.split(" ") if w] + [None]


class Plain:
    """Katz backoff over all words of some texts, with one place for unseen words."""

    def __init__(self, texts):
        self.words = Counter(t for x in texts for t in tokens(x))
        self.total = sum(self.words.values())
        self.pairs = Counter()
        for x in texts:
            self.pairs.update(zip([None, *tokens(x)], tokens(x)))
        self.discount = ngrams.discounts(Counter(self.pairs.values()))
        self.classes = {*self.words, "*"}

    def own(self, word):
        return (self.words[word] or 1) / (self.total + 1)

    def after(self, history, word):
        total = 1 + self.words[history]
        seen = {w: self.discount[min(c, 6)] * c / total for (h, w), c in self.pairs.items() if h == history}
        return seen.get(word, (1 - sum(seen.values())) / (1 - sum(map(self.own, seen))) * self.own(word))

    def score(self, text):
        row = tokens(text)
        return sum(math.log10(self.after(h, w)) for h, w in zip([None, *row], row))


@pytest.mark.parametrize("block, size", [(10 ** 6, 10 ** 7), (10 ** 6, 300), (50, 300)])
def test_scores_equal_the_written_out_model(spark, monkeypatch, block, size):
    monkeypatch.setattr(ngrams, "BLOCK", block)
    monkeypatch.setattr(ngrams, "SLICE", size)
    rng = random.Random(2)
    # Made-up texts over a small vocabulary with a long tail, and odd ones.
    words = ["the", "The", "of", "a", "é", *(f"w{i}" for i in range(60))]
    texts = [None, "", " \t", "A\x0bB", *(" ".join(rng.choices(words, [30, 9, 20, 9, 9] + [1] * 60, k=rng.randint(1, 30))) for _ in range(80))]
    train = [i for i in range(len(texts)) if i % 5]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    got = {r.id: r for r in ngrams.katz_scores(docs, F.col("doc_id") % 5 != 0).collect()}
    plain = Plain([texts[i] for i in train])
    for history in plain.classes:
        assert math.isclose(sum(plain.after(history, w) for w in plain.classes), 1)
    total, distinct = plain.total, len(plain.words)
    for i, text in enumerate(texts):
        row, r = tokens(text), got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(row), sum(w in plain.words for w in row), total)
        assert math.isclose(r.base_score, sum(math.log10((plain.words[w] + 1) / (total + distinct + 1)) for w in row), rel_tol=1e-9)
        assert math.isclose(r.score, plain.score(text), rel_tol=1e-9), text


def test_rare_words_keep_their_bigrams_in_a_large_vocabulary(spark):
    # Made-up words, more than a million of them, each seen once.
    texts = [" ".join(f"w{i}" for i in range(begin, begin + 11_000)) for begin in range(0, 1_100_000, 11_000)]
    asked = ["w5 w6", "w6 w5"]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string").repartition(4)
    got = {r.id: r.score for r in ngrams.katz_scores(docs, F.col("doc_id") < len(texts)).collect()}
    plain = Plain(texts)
    for i, text in enumerate(asked, len(texts)):
        assert math.isclose(got[i], plain.score(text), rel_tol=1e-9)


def test_held_out_texts_are_more_probable_than_by_words_alone(spark):
    rows = queries.language_model_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_empty_table_and_nothing_to_learn_from(spark):
    assert ngrams.katz_scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
    one = ngrams.katz_scores(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert one.n_tokens == 3 and one.train_tokens == 0 and one.n_known == 0 and one.score <= 0


def test_rows_without_an_id_form_one(spark):
    docs = spark.createDataFrame([(None, "a b"), (2 ** 60 + 1, "a"), (None, None)], "doc_id long, text string")
    got = {r.id: r.n_tokens for r in ngrams.katz_scores(docs, F.lit(True)).collect()}
    assert got == {None: 4, 2 ** 60 + 1: 2}


def test_a_bigram_of_all_documents_is_sent_once_a_slice(spark, monkeypatch):
    tables, score = [], ngrams.score_bigrams
    monkeypatch.setattr(ngrams, "score_bigrams", lambda table, *rest: tables.append(table) or score(table, *rest))
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text")).coalesce(1)
    assert ngrams.katz_scores(docs, F.lit(True)).count() == 5000
    assert sum(sum(r.sizes) for r in tables[0].select("sizes").collect()) == 3
