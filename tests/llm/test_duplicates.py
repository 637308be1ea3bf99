"""Exact and near duplicates and sharding against brute force and published values."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridbias.llm import exact, sharding, simhash
from gridbias.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    """The definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values: list[int], within: int) -> list[int]:
    """Smallest position reachable from each position, by comparing all pairs."""
    root = list(range(len(values)))
    for _ in values:
        new = [min([root[i], *(root[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= within)]) for i, v in enumerate(values)]
        if new == root:
            break
        root = new
    return root


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, edited copies, exact copies and odd ones."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "ÄÖ", "gamma.", "x", "delta", "of", "the", "İ"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    long = [" ".join(rng.choices(words, k=800)) for _ in range(8)]
    near = [t + " " + rng.choice(words) for t in long for _ in range(6)]
    return [None, "", " \n\t ", "one", "ONE", "two words", "A\x0bB\x0cC d", *base, *long, *near, base[0], base[0]]


def test_near_duplicate_groups_equal_all_pairs(spark, texts):
    # Made-up columns named like the operator's own.
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, root int")
    got = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint % 2 ** 64 for i in range(len(texts))] == prints
    expected = groups_of(prints, 2)
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(texts) - 10


def test_close_pairs_lose_none(monkeypatch):
    monkeypatch.setattr(simhash, "DIRECT", 16)
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2 ** 63, 300, np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) | (np.uint64(1) << rng.integers(0, 64, 300, np.uint64))
    prints = np.unique(np.concatenate([base, base ^ flips, base ^ np.uint64(1)]))
    all_pairs = {(i, j) for i, j in zip(*np.nonzero(simhash.distance(prints[:, None], prints[None, :]) <= 2)) if i < j}
    found = {(min(a, b), max(a, b)) for i, j in simhash.close_pairs(prints, 2) for a, b in zip(i, j)}
    assert found == all_pairs
    tree = simhash.plant(prints, 2, 50)
    shards = [set(rows) for _, rows in simhash.route(tree, prints, 2)]
    assert len(shards) > 5 and all(any(i in s and j in s for s in shards) for i, j in all_pairs)


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100 + i, 100) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 30)}}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups(spark, texts, keep, weak):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, kept string, hash int")
    hash_of = {"hash_of": lambda text: F.length(text) % 7} if weak else {}  # different texts share a hash
    got = {r.doc_id: r for r in exact.exact_duplicates(docs, keep, **hash_of).collect()}
    pick = {"smallest": min, "largest": max}[keep]
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].hash) == (pick(same), len(same), pick(same) == i, 5)


def jump(key: int, shards: int) -> int:
    """The published algorithm, stated with Python's integers."""
    at, to = -1, 0
    key %= 2 ** 64
    while to < shards:
        at = to
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        to = int((at + 1) * (2 ** 31 / ((key >> 33) + 1)))
    return at


def test_shards_follow_the_jump_algorithm(spark):
    keys = [0, 1, -1, 2 ** 63 - 1, -2 ** 63, None, *random.Random(1).choices(range(10 ** 12), k=400)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    counts = (1, 2, 8, 9, 1000)
    for r in rows.select("k", *(sharding.shard_of(F.col("k"), n).alias(f"s{n}") for n in counts)).collect():
        assert [r[f"s{n}"] for n in counts] == [jump(r.k or 0, n) for n in counts]


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_BITS", 3)
    rows = spark.createDataFrame([(i % 150, "s") for i in range(500)], "doc_id long, shard string").repartition(5)
    got = sharding.assign_shards(rows, "doc_id", 8).collect()
    slots = Counter((r.shard, r.slot) for r in got)
    sizes = Counter(r.shard for r in got)
    assert len(got) == 500 and set(slots) == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert exact.exact_duplicates(none).count() == 0
    assert sharding.assign_shards(none, "doc_id", 3).count() == 0


def test_content_hash_has_128_bits(spark):
    row = spark.sql("SELECT 'é' t").select(exact.content_hash(F.col("t"))).first()
    assert bytes(row[0]) == hashlib.md5("é".encode()).digest()
