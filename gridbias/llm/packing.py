"""Pack token sequences: fill as few fixed-length sequences as possible with document pieces.

Which pieces share a sequence depends only on their lengths, and there are at most ``capacity``
different lengths.  The packing is therefore planned over the histogram of lengths, where equal
bins are kept once with their number: best fit first, then a local search that exchanges or moves
pieces between underfull bins.  Every step raises the sum of squared fills, so the emptiest bins
drain until they vanish.  The plan is a small table however many documents there are; Spark
numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridbias.llm.common import slices, text_rows
from gridbias.llm.tokens import file_encoder
from gridbias.session import materialize

Bins = Counter  # sorted tuple of piece lengths -> number of such bins


def best_fit(histogram: dict[int, int], capacity: int) -> Bins:
    """Best fit of all pieces, longest first; equal bins are treated together."""
    open_bins: dict[int, Counter] = {capacity: Counter()}  # free space -> kinds of bin
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = min((f for f, kinds in open_bins.items() if f >= length and kinds), default=capacity)
            kinds = open_bins[free]
            kind = next(iter(kinds), ())
            each = min(free // length, left)
            number = left // each
            if kinds:
                number = min(number, kinds[kind])
                kinds[kind] -= number
                if not kinds[kind]:
                    del kinds[kind]
            open_bins.setdefault(free - each * length, Counter())[kind + (length,) * each] += number
            left -= each * number
    return Counter({tuple(sorted(k)): n for kinds in open_bins.values() for k, n in kinds.items() if k})


@lru_cache(maxsize=10_000)
def _offers(empty: tuple) -> tuple[int, dict[int, tuple]]:
    """Pieces that can leave a bin, one or two at a time, by their length; also as the set bits of a number."""
    distinct = sorted(set(empty))
    found = {a: (a,) for a in distinct}
    for i, a in enumerate(distinct):
        for b in distinct[i if empty.count(a) > 1 else i + 1:]:
            found.setdefault(a + b, (a, b))
    return sum(1 << length for length in found), found


def _gain(full: tuple, offers: int, free: int) -> tuple[int, int] | None:
    """Length to swap out of the fuller bin (0: none) and length to take, so that it gains most without overflow."""
    best, found = 0, None
    for out in (0, *set(full)):
        fitting = offers >> (out + 1) & ((1 << free) - 1)  # what is longer by 1 to ``free`` tokens
        if fitting.bit_length() > best:
            best, found = fitting.bit_length(), (out, out + fitting.bit_length())
    return found


def local_search(bins: Bins, capacity: int) -> Bins:
    """Move or exchange pieces (one for one, two for one) between underfull bins.

    Each step takes space from an emptier bin and fills a fuller one, which raises the sum of
    squared fills; a bin that loses its last piece is gone.  Ends when the number of bins meets
    the lower bound or no step improves on any two bins.
    """
    bins = Counter(bins)
    least = -(-sum(sum(k) * n for k, n in bins.items()) // capacity)
    while sum(bins.values()) > least:
        underfull = sorted((k for k in bins if sum(k) < capacity), key=lambda k: (sum(k), k))
        step = None
        for i, empty in enumerate(underfull):
            offers, pieces = _offers(empty)
            for full in reversed(underfull[i:]):
                if full == empty and bins[full] < 2:
                    continue
                if swap := _gain(full, offers, capacity - sum(full)):
                    step = full, empty, ((swap[0],) if swap[0] else (), pieces[swap[1]])
                    break
            if step:
                break
        if not step:
            break
        full, empty, (out, into) = step
        number = bins[full] // 2 if full == empty else min(bins[full], bins[empty])
        fuller, emptier = Counter(full), Counter(empty)
        fuller.subtract(out), fuller.update(into)
        emptier.subtract(into), emptier.update(out)
        for kind, change in ((full, -number), (empty, -number), (tuple(sorted(fuller.elements())), number),
                             (tuple(sorted(emptier.elements())), number)):
            bins[kind] += change
            if not bins[kind] or not kind:
                del bins[kind]
    return bins


def places(bins: Bins) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, pieces of this length in each bin, offset)``."""
    rows, used, sequence = [], Counter(), 0
    for kind, number in sorted(bins.items()):
        offset = 0
        for length, each in sorted(Counter(kind).items()):
            rows.append((length, used[length], sequence, each, offset))
            used[length] += each * number
            offset += each * length
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, close it with ``end_id`` and cut it into pieces of at most ``capacity``.

    Only the first piece of a cut document is shorter than the capacity.  ``task`` and ``rank``
    number the pieces of one length within the task that made them.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = file_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows: list[tuple] = []
            owner = []
            for i, packed in enumerate(encoder.pack(next(text_rows([batch]))[1])):
                data = memoryview(packed + end)
                total = len(data) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    length = stop - start
                    rows.append((piece, start, length, crc32(data[start * 4:stop * 4]), task, seen[length]))
                    owner.append(i)
                    seen[length] += 1
                    start = stop
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *(pa.array(c) for c in columns[1:])],
                names=["id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, rank bigint")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all documents into as few sequences of ``capacity`` tokens as the search finds.

    Returns one row per piece: ``id, piece, start, length, ids_crc32, sequence_id, offset``; the
    pieces of a sequence follow each other without gaps.  A NULL or empty text is a piece with
    only the end id.  No rows give no sequences.  Repeated ids are separate documents, and other
    columns of ``docs`` are ignored.
    """
    pieces = materialize(cut_documents(docs, tokenizer, end_id, capacity, id_col, text_col), "pieces")
    counts = pieces.groupBy("task", "length").agg((F.max("rank") + 1).alias("number"))
    histogram = {r.length: r.number for r in
                 counts.groupBy("length").agg(F.sum("number").alias("number")).collect()}  # capacity rows at most
    table = places(local_search(best_fit(histogram, capacity), capacity))

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("task", "length", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("shift"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            row = table[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            inner = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 2] + inner // row[:, 3]),
                 pa.array(row[:, 4] + inner % row[:, 3] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = pieces.schema["id"].dataType.simpleString()
    return (pieces.join(shifts, ["task", "length"])
            .select("id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("shift")).alias("rank"))
            .mapInArrow(place, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                               "sequence_id bigint, offset bigint"))
