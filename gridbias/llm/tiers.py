"""Pack documents into training sequences of several lengths, without padding.

Context sizes are powers of two.  Each document belongs to the tier of the smallest context that
holds it; longer ones first fill whole windows of the longest context.  A tier opens one window for
each of its documents, longest contexts first, and fills the gap behind it with the best fitting
documents of shorter tiers.  Where none fits, a document is cut to fill the gap exactly and its rest
goes back to the tier of its new length.  What is left in the end fills ever shorter windows.  Every
sequence is therefore as long as its context.

Which pieces share a window depends on their lengths alone, so the plan is made over the number of
documents of each length, and windows alike are planned together.  The plan stays small however
many documents there are.

A training step takes the same number of tokens from one tier.  Steps of all tiers are interleaved
in proportion, so that every stretch of steps has the same mix of lengths.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridbias.llm.common import pack, slices, text_rows, unpack
from gridbias.llm.tokens import file_encoder
from gridbias.session import materialize

#: Context sizes of the tiers.
CONTEXTS = (2048, 1024, 512, 256)


class Part(NamedTuple):
    """A stretch of ``count`` documents alike: all ``whole`` tokens long, numbered from ``first``."""

    whole: int
    first: int
    count: int
    start: int


class Pool:
    """Parts that wait for a window, by length."""

    def __init__(self, histogram: dict[int, int]):
        self.parts: dict[int, list[Part]] = defaultdict(list)
        self.lengths: list[int] = []
        self.tokens = 0
        for length, count in histogram.items():
            self.add(length, Part(length, 0, count, 0))

    def add(self, length: int, part: Part) -> None:
        if not self.parts[length]:
            insort(self.lengths, length)
        self.parts[length].append(part)
        self.tokens += length * part.count

    def take(self, length: int, most: int) -> Part:
        """Remove up to ``most`` documents of one part."""
        part = self.parts[length].pop()
        if part.count > most:
            self.parts[length].append(part._replace(first=part.first + most, count=part.count - most))
            part = part._replace(count=most)
        if not self.parts[length]:
            self.lengths.remove(length)
        self.tokens -= length * part.count
        return part


def plan(histogram: dict[int, int], contexts: tuple[int, ...] = CONTEXTS) -> tuple[np.ndarray, dict[int, tuple[int, int]]]:
    """Place all documents, given the number of each length up to the longest context.

    Returns rows ``(document length, start, first number, count, length, first sequence, pieces in
    each sequence, offset)`` and, for each context, its first sequence and number of sequences.
    """
    pool, rows, sequence, made = Pool(histogram), [], 0, {}

    def place(part: Part, length: int, first: int, each: int, offset: int) -> None:
        rows.append((part.whole, part.start, part.first, part.count, length, first, each, offset))

    for context in [*contexts, *(contexts[-1] >> k for k in range(1, contexts[-1].bit_length()))]:
        begin = sequence
        while pool.tokens >= context and (pool.lengths[-1] > context // 2 or context <= contexts[-1]):
            # The windows opened together get one document each; there are tokens enough to fill them all.
            longest = pool.lengths[-1]
            opened = pool.take(longest, pool.tokens // context)
            if longest > context:
                pool.add(longest - context, opened._replace(start=opened.start + context))
            place(opened, min(longest, context), sequence, 1, 0)
            open_windows = [(-opened.count, sequence, min(longest, context))]
            sequence += opened.count
            while open_windows:  # most windows alike first, so that few rests stay behind for single ones
                number, first, used = heappop(open_windows)
                number = -number
                gap = context - used
                if not gap:
                    continue
                at = bisect_right(pool.lengths, gap)
                if at:
                    length = pool.lengths[at - 1]
                    each = min(gap // length, pool.parts[length][-1].count)
                    part = pool.take(length, min(number, pool.parts[length][-1].count // each) * each)
                else:
                    whole, length, each = pool.lengths[bisect_left(pool.lengths, gap)], gap, 1
                    part = pool.take(whole, number)
                    pool.add(whole - gap, part._replace(start=part.start + gap))
                place(part, length, first, each, used)
                filled = part.count // each
                if filled < number:
                    heappush(open_windows, (filled - number, first + filled, used))
                heappush(open_windows, (-filled, first, used + each * length))
        if sequence > begin:
            made[context] = (begin, sequence - begin)
    return np.array(rows, np.int64).reshape(-1, 8), made


def step_numbers(made: dict[int, tuple[int, int]], step_tokens: int) -> np.ndarray:
    """Rows ``(first sequence, context, sequences in each step, steps of the tier)`` by first sequence."""
    rows = [(first, context, max(1, step_tokens // context), -(-number // max(1, step_tokens // context))) for context, (first, number) in made.items()]
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def step_of(sequences: np.ndarray, tiers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and step of each sequence; the steps of a tier are spread evenly over all steps."""
    tier = np.searchsorted(tiers[:, 0], sequences, "right") - 1
    first, context, each, steps = tiers[tier].T
    own = (sequences - first) // each
    step = np.zeros(len(own), np.int64)
    for other, (*_, number) in enumerate(tiers):
        # Steps of the other tier whose middle lies before this one's; of equal ones the earlier tier's comes first.
        ahead = (2 * own + 1) * number - steps
        step += np.clip(np.where(other < tier, ahead // (2 * steps) + 1, -(-ahead // (2 * steps))), 0, number)
    return context, step


def encode_windows(docs: DataFrame, tokenizer: str, end_id: int, longest: int, id_col: str, text_col: str) -> DataFrame:
    """Encode each text, close it with ``end_id`` and cut off whole windows of ``longest`` tokens.

    ``task`` and ``rank`` number the pieces of one length within the task that made them.  Pieces
    below ``longest`` keep their ids, since the plan may cut them.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = file_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, 4_000_000):
            rows, owner, kept = [], [], []
            for i, packed in enumerate(encoder.pack(next(text_rows([batch]))[1])):
                data = memoryview(packed + end)
                total = len(data) // 4
                for start in range(0, total, longest):
                    piece = data[start * 4:(start + longest) * 4]
                    length = len(piece) // 4
                    rows.append((start, length, crc32(piece), total, task, seen[length]))
                    kept.append(pack(np.frombuffer(piece, "<u4")) if length < longest else None)
                    owner.append(i)
                    seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, columns), pa.array(kept, pa.binary())],
                                             names=["id", "start", "length", "ids_crc32", "doc_tokens", "task", "rank", "ids"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task bigint, rank bigint, ids binary")


def pack_tiers(docs: DataFrame, tokenizer: str, end_id: int, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = 16_384,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all documents into sequences that are exactly as long as their context.

    ``contexts`` are powers of two in falling order; only what is left in the end, less than the
    shortest of them, fills shorter windows.  Returns one row per piece: ``id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset, context, step``; the pieces of a sequence follow each
    other without gaps.  Steps hold ``step_tokens`` tokens of one context, a tier's last step maybe
    fewer.  A NULL or empty text is a piece with only the end id.  No rows give no sequences.
    Repeated ids are separate documents, and other columns of ``docs`` are ignored.
    """
    if any(c & (c - 1) for c in contexts) or list(contexts) != sorted(set(contexts), reverse=True):
        raise ValueError("contexts must be powers of two in falling order")
    longest = contexts[0]
    pieces = materialize(encode_windows(docs, tokenizer, end_id, longest, id_col, text_col), "windows")
    counts = pieces.groupBy("task", "length").agg((F.max("rank") + 1).alias("number"))
    histogram = {r.length: r.number for r in
                 counts.groupBy("length").agg(F.sum("number").alias("number")).collect()}  # a row for each length up to the longest context
    table, made = plan(histogram, contexts)
    tiers = step_numbers(made, step_tokens)
    table = table[np.lexsort((table[:, 2], table[:, 1], table[:, 0]))]
    groups = table[:, 0] * (longest + 1) + table[:, 1]
    keys = groups << 40 | table[:, 2]

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("task", "length", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("shift"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, rank, crc, shift = (batch.column(c).to_numpy() for c in ("length", "rank", "ids_crc32", "start"))
            ids, found = batch.column("ids"), []
            owner, start = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            while len(owner):  # once for each cut of the most cut document
                row = table[np.searchsorted(keys, (whole[owner] * (longest + 1) + start) << 40 | rank[owner], "right") - 1]
                inner = rank[owner] - row[:, 2]
                length, sums = row[:, 4], crc[owner]
                for i in np.flatnonzero(length < whole[owner]).tolist():
                    part = unpack(ids[int(owner[i])].as_py(), "<u4")[0][start[i]:start[i] + length[i]]
                    sums[i] = crc32(part.tobytes())
                found.append((owner, shift[owner] + start, length, sums, row[:, 5] + inner // row[:, 6], row[:, 7] + inner % row[:, 6] * length))
                start, more = start + length, start + length < whole[owner]
                owner, start = owner[more], start[more]
            owner, *columns = map(np.concatenate, zip(*found))
            context, step = step_of(columns[3], tiers)
            taken = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(taken), *map(pa.array, columns[:3]), batch.column("doc_tokens").take(taken), *map(pa.array, columns[3:]),
                 pa.array(context), pa.array(step)],
                names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step"])

    kind = pieces.schema["id"].dataType.simpleString()
    return (pieces.join(shifts, ["task", "length"])
            .select("id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("shift")).alias("rank"), "ids")
            .mapInArrow(place, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
                               "offset bigint, context bigint, step bigint"))
