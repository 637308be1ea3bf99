"""Merkle proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridbias.llm import manifest, queries

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of some leaves, and for each the digests beside it on the way up."""
    proofs, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(b, min(b + 16, len(nodes))) for b in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf] += [nodes[j] for j in run if j != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf_of(r) for r in groups[name]]) for name in names]
    root, above = tree([t[0] for t in trees])
    return {row: (leaf_of(row), sub, root, digest(*proofs[i], *above[g]))
            for g, (name, (sub, proofs)) in enumerate(zip(names, trees)) for i, row in enumerate(groups[name])}


def made_up(number: int) -> list[tuple]:
    """A large source, one without a name, and many small ones; texts may be missing or empty."""
    texts = [None, "", "Plain Text", "é \U0001f642 ẞ", "A" * 3000]
    return [(i * 7 % 1009, "large" if i < 290 else None if i < 330 else f"s{i % 23}é", None if i % 5 else "de", i % 3 or None, texts[i % 5])
            for i in range(number)]


@pytest.mark.parametrize("rows", [made_up(400), made_up(17), made_up(1), made_up(400)[289:291],
                                  [*made_up(3), (None, "large", None, None, "x"), (0, "large", None, 1, "another")]])
def test_every_row_has_its_proof(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    proved = manifest.prove_rows(docs.withColumn("proof", F.lit(1)).withColumn("level", F.lit("x")).repartition(3),
                                 manifest.row_digest(*map(F.col, COLUMNS)))
    found = {r.leaf: (r.leaf, r.subroot, r.root, r.p, r.f) for r in
             proved.withColumn("p", manifest.proof_digest(F.col("proof"))).withColumn("f", manifest.fold(F.col("leaf"), F.col("proof"))).collect()}
    assert found == {v[0]: (*v, v[2]) for v in expected(rows).values()}


def test_repeated_rows_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a", "x")] * 20, "doc_id long, source string, text string")
    rows = manifest.prove_rows(docs, manifest.row_digest(F.col("text"))).collect()
    root, _ = tree([digest("1:x")] * 20)
    assert len(rows) == 20 and {r.root for r in rows} == {root}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.prove_rows(docs, manifest.row_digest(F.col("text"))).collect() == []


def test_tampered_texts_lead_to_another_root(spark, tmp_path):
    rows = made_up(120)
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    from zlib import crc32
    want = expected(rows)
    for r in queries.manifest_proofs(spark, str(tmp_path)).collect():
        row = next(x for x in rows if x[0] == r.doc_id)
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[row]
        touched = crc32(str(r.doc_id).encode()) % 5 == 0 and row[4] in ("Plain Text", "A" * 3000)
        assert r.verified == (not touched) == (r.folded_root == r.root)
