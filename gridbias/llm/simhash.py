"""Near duplicates by SimHash, linked exactly through vantage-point partitions.

A vantage point splits fingerprints by their Hamming distance to it.  If two fingerprints differ
in at most ``t`` bits, their distances to the vantage point differ by at most ``t`` as well, so a
fingerprint just outside the radius is copied to the inner side too and every close pair meets on
at least one side.  A tree of such splits, fitted on a bounded sample, deals all fingerprints out
to shards; inside a shard the same splits go on until few enough are left to compare directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbias.llm.common import lower_words, slices, text_rows
from gridbias.llm.components import connected_components
from gridbias.session import materialize

#: Fingerprints that a shard should hold, and sampled ones from which its borders are drawn.
SHARD, SAMPLED = 20_000, 64
#: The sample never exceeds this; beyond it shards grow instead of the tree.
MOST_SAMPLED = 1_000_000
#: Fingerprints compared directly.
DIRECT = 512


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash over the text's word shingles, repeats included; 0 without a word."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(list(map(len, words))) + np.arange(len(words))
    first = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    cuts = zip(first[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in cuts), "<u8", n)
    for begin in range(0, n, 100_000):
        part = hashes[begin:begin + 100_000].view(np.uint8)
        total += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of each whole text; NULL and texts without words have fingerprint 0."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in next(text_rows([batch]))[1]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(digest, "id bigint, fingerprint bigint")


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def choose_split(prints: np.ndarray, within: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that divide the fingerprints well and copy few of them.

    None if no split leaves both sides clearly smaller.
    """
    best = None
    for point in prints[np.linspace(0, len(prints) - 1, 8).astype(int)]:
        below = np.cumsum(np.bincount(distance(prints, point), minlength=65 + within)) / len(prints)
        for radius in range(64):
            inner, outer = below[radius + within], 1 - below[radius]
            cost = inner ** 2 + outer ** 2
            if max(inner, outer) < 0.85 and (best is None or cost < best[0]):
                best = cost, point, radius
    return best and best[1:]


def plant(prints: np.ndarray, within: int, size: int) -> list:
    """Vantage-point tree over a sample: ``[point, radius, inner, outer]``, or ``[]`` for a shard."""
    split = choose_split(prints, within) if len(prints) > size else None
    if not split:
        return []
    point, radius = split
    d = distance(prints, point)
    return [point, radius, plant(prints[d <= radius + within], within, size), plant(prints[d > radius], within, size)]


def route(tree: list, prints: np.ndarray, within: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shard numbers with the positions of the fingerprints that belong there."""
    pending, shard = [(tree, np.arange(len(prints)))], 0
    while pending:
        node, rows = pending.pop()
        if node:
            d = distance(prints[rows], node[0])
            pending += [(node[3], rows[d > node[1]]), (node[2], rows[d <= node[1] + within])]
        else:
            yield shard, rows
            shard += 1


def close_pairs(prints: np.ndarray, within: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs that differ in at most ``within`` bits, in blocks; pairs can recur."""
    pending = [np.arange(len(prints))]
    while pending:
        rows = pending.pop()
        split = choose_split(prints[rows], within) if len(rows) > DIRECT else None
        if split:
            d = distance(prints[rows], split[0])
            pending += [rows[d <= split[1] + within], rows[d > split[1]]]
            continue
        for begin in range(0, len(rows), DIRECT):
            block = rows[begin:begin + DIRECT]
            rest = rows[begin:]
            i, j = np.nonzero(distance(prints[block][:, None], prints[rest][None, :]) <= within)
            ahead = j > i
            yield block[i[ahead]], rest[j[ahead]]


def roots(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest position connected to each of ``n`` positions."""
    root = np.arange(n)
    for i, j in pairs:
        while len(i):
            i, j = root[i], root[j]
            apart = i != j
            i, j = np.maximum(i[apart], j[apart]), np.minimum(i[apart], j[apart])
            np.minimum.at(root, i, j)
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    return root


def link(prints: DataFrame, within: int) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the distinct ``fingerprint`` values in close reach.

    A shard returns a spanning forest of its links, at most one edge per fingerprint, never all
    pairs of a group.
    """
    number = prints.count()
    share = min(1.0, SAMPLED / SHARD, MOST_SAMPLED / max(number, 1))
    sample = prints.sample(share, 7).toArrow()["fingerprint"].to_numpy().view(np.uint64) if number > SHARD \
        else np.zeros(0, np.uint64)
    tree = plant(sample, within, SAMPLED)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for shard, rows in route(tree, values.view(np.uint64), within):
                if len(rows):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard)), pa.array(values[rows])],
                                                     names=["shard", "fingerprint"])

    def connect(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["fingerprint"].to_numpy())
        root = roots(len(values), close_pairs(values.view(np.uint64), within))
        linked = root != np.arange(len(values))
        return pa.table({"a": values[linked], "b": values[root[linked]]})

    dealt = prints.mapInArrow(deal, "shard bigint, fingerprint bigint")
    return dealt.groupBy("shard").applyInArrow(connect, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, within: int = 2, shingle: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``within`` differing bits.

    Returns one row per document: ``id, fingerprint`` (as a signed integer) and ``component_id``,
    the smallest id in its group, which is its own if it has no near duplicate.  Ids are integers.
    A row without an id gets its group's name too, NULL if no member has an id.  Rows that repeat
    an id each keep a row.  Other columns are ignored.
    """
    rows = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    first = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct_fingerprints")
    found = connected_components(link(first.select("fingerprint"), within))
    member = first.join(found, first.fingerprint == found.node, "left") \
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "id")
    names = member.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = member.join(names, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("id", "fingerprint", "component_id")
