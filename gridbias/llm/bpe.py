"""Byte-level byte-pair encoding by ranks, and its inverse.

Spark splits the texts into words; each task then takes the distinct words of its rows, folds the
ranked merges over the bytes of each, and gathers the ids of every text from them.  Decoding
concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space as Unicode defines it, written out because Java's ``\s`` is ASCII only.
SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Contractions, then letters, digits or other signs with an optional space before, then space.
WORDS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words remembered by one Python worker.
REMEMBERED = 200_000


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, one base64 string and number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the adjacent pair of lowest rank, the leftmost first, until none is left.

    Pairs wait in a heap by rank and place, so that a word of a million bytes takes seconds.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))  # where the next and last part start
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = after[start]
        if not start < middle < end or after[middle] != end:  # one of the two parts has been merged since
            continue
        after[start], after[middle] = end, 0
        if end < size:
            before[end] = start
            if (rank := ranks.get(word[start:after[end]])) is not None:
                heappush(heap, (rank, start, after[end]))
        if start and (rank := ranks.get(word[before[start]:end])) is not None:
            heappush(heap, (rank, before[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:after[start]]])
        start = after[start]
    return ids


class WordEncoder:
    """Ids of distinct words, remembered across the batches of one Python worker."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = REMEMBERED):
        self.ranks = ranks
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def __call__(self, words: pa.ListArray) -> pa.ListArray:
        pa.default_memory_pool().release_unused()  # workers live on, and so would what the last batch took
        coded = words.flatten().dictionary_encode()
        if len(self.known) > self.remembered:
            self.known = {}
        ids = []
        for word in coded.dictionary.to_pylist():
            if (found := self.known.get(word)) is None:
                found = self.known[word] = np.array(merge(word.encode(), self.ranks), np.int32).tobytes()
            ids.append(found)
        cuts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        gathered = pa.ListArray.from_arrays(pa.array(cuts), values).take(coded.indices)
        lengths = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(gathered).to_numpy())])[lengths.astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), gathered.flatten())


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(load_ranks(path))


@lru_cache(maxsize=2)
def piece_table(path: str) -> pa.Array:
    """Byte strings by id."""
    ranks = load_ranks(path)
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        table[rank] = piece
    return pa.array(table, pa.binary())


def encode(text: Column, ranks_path: str) -> Column:
    """Ids (``array<int>``) of a text by the ranks in a file; NULL is an empty text, with no ids."""
    @F.arrow_udf("array<int>")
    def ids(words: pa.Array) -> pa.Array:
        return word_encoder(ranks_path)(words)

    return ids.asNondeterministic()(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0)))


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that a list of ids stands for; an empty list gives empty bytes."""
    @F.arrow_udf("binary")
    def pieces(lists: pa.Array) -> pa.Array:
        table = piece_table(ranks_path)
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        found = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), table.take(lists.flatten()))
        return pc.binary_join(found, b"")

    return pieces.asNondeterministic()(ids)


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``ids`` and the bytes ``decoded`` from them; other columns are ignored."""
    encoded = docs.select(F.col(id_col), encode(F.col(text_col), ranks_path).alias("ids"))
    return encoded.select(id_col, "ids", decode(F.col("ids"), ranks_path).alias("decoded"))
