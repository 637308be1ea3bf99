"""Removal of repeated passages against a dictionary of all byte strings."""

import hashlib
import os
import random

import numpy as np
import pytest

from gridbias.llm import passages


def plain(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple]:
    """Every string's smallest document, then each byte by itself."""
    least: dict[bytes, int] = {}
    texts = {i: (t or "").encode() for i, t in docs}
    for i, t in sorted(texts.items()):
        for s in range(len(t) - length + 1):
            least.setdefault(t[s:s + length], i)
    found = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if least[t[s:s + length]] < i:
                gone[s:s + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(1 for s in bytes(gone).split(b"\0") if s)
        found[i] = (len(t), sum(gone), spans, kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("length, chunk, often", [(50, 10 ** 7, 10 ** 4), (50, 4000, 10 ** 4), (32, 4000, 10 ** 4), (86, 4000, 10 ** 4), (50, 4000, 2), (33, 10 ** 7, 4), (86, 4000, 1)])
def test_removal_equals_the_plain_definition(spark, monkeypatch, length, chunk, often):
    monkeypatch.setattr(passages, "CHUNK", chunk)
    monkeypatch.setattr(passages, "OFTEN", often)
    rng = random.Random(length)
    # Made-up texts that share passages at many offsets, some just too short, some periodic.
    fresh = lambda n: "".join(rng.choices("abc déf 日\n", k=n))
    shared = [fresh(n) for n in (20, 31, 49, 50, 51, 60, 90, 200)]
    texts = [None, "", "x" * length, "x" * length, "x" * (length - 1), "ab" * 200, "ba" * 150, "x" * 300]
    texts += ["".join(x for _ in range(rng.randint(1, 5)) for x in (fresh(rng.randint(0, 80)), rng.choice(shared)[rng.randint(0, 9):])) for _ in range(80)]
    texts += texts[-3:]
    ids = rng.sample(range(-1000, 1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids, texts)], "doc_id long, text string, kept string, part int").repartition(4)
    expected = plain(list(zip(ids, texts)), length)
    got = passages.remove_passages(docs, length).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.text, r.kept_sha256) == expected[r.id]


def test_a_passage_of_all_documents_is_sent_once_by_each_part(spark, monkeypatch):
    sent, compare = [], passages.repeated_windows
    monkeypatch.setattr(passages, "repeated_windows", lambda strings, *rest: sent.append(strings) or compare(strings, *rest))
    text = "a passage that is long enough to be found in more than one document"
    docs = spark.createDataFrame([(i, text) for i in range(1000)], "doc_id long, text string")
    assert sum(r.n_removed for r in passages.remove_passages(docs).collect()) == 999 * len(text)
    found = [np.frombuffer(r.data, "<i8", 2)[1] for r in sent[0].select("data").collect()]
    assert 0 < sum(found) < len(text)


def test_given_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    expected = plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 50)
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, r.text, r.kept_sha256) for r in passages.remove_passages(docs).collect()}
    assert got == expected and sum(x[1] for x in got.values()) > 0


def test_interleaving_finds_equal_strings():
    rows = np.random.default_rng(1).integers(0, 2, (300, 20), np.uint8)
    numbers = passages.equal_strings(rows, 8)
    names = {}
    for row, found in zip(rows, numbers):
        for s, n in enumerate(found):
            assert names.setdefault(row[s:s + 8].tobytes(), n) == n
    assert len(set(names.values())) == len(names)


def test_repeated_and_missing_ids_and_no_rows(spark):
    text = "a passage that is long enough to be found in more than one document"
    rows = [(None, text), (None, text), (1, text), (1, text + "!"), (2, text)]
    got = sorted((r.id or 0, r.n_removed) for r in passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (1, 0), (2, len(text))]
    assert passages.remove_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
