"""Importance resampling against a version in plain Python."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from gridbias.llm import queries, resampling

TEXTS = [None, "", "...", "One", "one TWO", "Ä-ä 日本語 x\x7fy\x00z a1 B2", "The target speaks of birds and of rare birds. " * 9,
         "Nothing here is like the other texts, it talks of engines\nand wheels " * 4, "word " * 5000] \
    + [f"{w} and {v} of birds " * 6 for w in ("rare", "small", "grey", "old") for v in ("sea", "land", "lake")]
TARGET = ["Birds of land and sea", "Rare birds", None]


def features(text) -> tuple[int, list[bytes]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [w.encode() for w in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows: list[tuple], target: list) -> list[tuple]:
    def counts(texts):
        return Counter(crc32(f) % 10_000 for t in texts for f in features(t)[1])

    s, t = counts(x for _, x in rows), counts(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    scored = []
    for i, text in rows:
        words, found = features(text)
        weight = sum(gain[crc32(f) % 10_000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    drawn = {id(r): n + 1 for n, r in enumerate(able[:25 * len(able) // 100])}
    return sorted(((r[0], *r[2:], drawn.get(id(r))) for r in scored), key=str)


def test_resampling_equals_plain_python(spark, tmp_path):
    rows = [(i * 3, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[6]), (3, TEXTS[7])]
    spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, rank int, buckets string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(t, 1) for t in TARGET], "text string, item_id int").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.target_resampling(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    found = sorted((tuple(r) for r in found.collect()), key=str)
    assert found == expected(rows, TARGET)
    assert sum(r[4] is not None for r in found) == 4


def test_documents_like_the_target_are_drawn_first(spark):
    """Half of the made-up documents speak of the target's subject; most of those drawn must."""
    birds, cars = "the small bird sings in the green tree near the lake " * 3, "the fast engine turns a wheel under our heavy truck again " * 3
    docs = spark.createDataFrame([(i, birds if i % 2 else cars) for i in range(400)], "doc_id long, text string")
    drawn = [r.id for r in resampling.resample(docs, docs.sparkSession.createDataFrame([(birds,)], "text string")).where("rank IS NOT NULL").collect()]
    assert len(drawn) == 100 and sum(i % 2 for i in drawn) >= 70


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == 1
