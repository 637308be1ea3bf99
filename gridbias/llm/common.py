"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridbias.session import materialize

#: Odd factor that spreads 64-bit numbers.
MIX = np.uint64(0x9E3779B97F4A7C15)


def lower_words(text: str) -> list[bytes]:
    """UTF-8 words of a text with A to Z in lower case.

    Words are parted by space, tab, line feed, VT, FF and CR, which is how ``bytes`` split and fold.
    """
    return text.encode().lower().split()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def held_out(id_column: Column, folds: int, fold: int = 2) -> Column:
    """True for the documents whose CRC-32 of the id as text falls into the held-out fold."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds == fold


def numbered(rows: DataFrame, order: list[Column], within: list[str] | None = None) -> DataFrame:
    """Number rows from 0 in ``order``, which starts with the columns ``within`` if each of their groups counts anew.

    The rows are dealt out by ranges and written; ``place`` is a row's number in its part plus the
    rows of earlier parts, so that no task sees more than its part, however large a group is.
    """
    within = within or []
    stored = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("row_at", F.monotonically_increasing_id()), "numbered") \
        .withColumn("row_part", F.shiftright("row_at", 33))
    parts = stored.groupBy("row_part", *within).agg(F.min("row_at").alias("first"), F.count(F.lit(1)).alias("number"))
    before = Window.partitionBy(*within).orderBy("row_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("number").over(before), F.lit(0)))
    same = F.col("a.row_part") == F.col("b.row_part")
    for column in within:
        same &= F.col(f"a.{column}").eqNullSafe(F.col(f"b.{column}"))
    place = F.col("row_at") - F.col("first") + F.col("earlier")
    return stored.alias("a").join(parts.alias("b"), same).select(*[F.col(f"a.`{c}`") for c in rows.columns], place.alias("place"))


def text_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of each Arrow batch whose first two columns they are; NULL text is empty."""
    for batch in batches:
        yield batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], most: int = 10_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches whose second column is text so that each holds about ``most`` bytes of it."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + most, "right")))
            yield batch.slice(begin, end - begin)
            pa.default_memory_pool().release_unused()  # workers live on, and so would what this slice took
            begin = end


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns of numbers, equal byte places side by side."""
    head, body = [len(columns)], []
    for column in columns:
        column = np.ascontiguousarray(column)
        raw = column.view(np.uint8).reshape(len(column), -1).T.tobytes() if len(column) else b""
        body.append(pa.compress(raw, "zstd", asbytes=True) if raw else b"")
        head += [len(column), len(raw), len(body[-1])]
    return np.array(head, "<i8").tobytes() + b"".join(body)


def unpack(data: bytes, *kinds) -> list[np.ndarray]:
    head = np.frombuffer(data, "<i8", 1 + 3 * len(kinds))[1:].reshape(-1, 3)
    at, columns = 8 * (1 + 3 * len(kinds)), []
    for kind, (n, raw, size) in zip(kinds, head.tolist()):
        planes = np.frombuffer(pa.decompress(data[at:at + size], raw, "zstd", asbytes=True) if raw else b"", np.uint8)
        columns.append(np.ascontiguousarray(planes.reshape(-1, n).T).view(kind).ravel() if n else np.zeros(0, kind))
        at += size
    return columns


def deal(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each part by ``keys``, in their order."""
    place = (keys.astype(np.uint64) * MIX >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        yield part, order[cuts[part]:cuts[part + 1]]


def blobs(rows: Iterable[tuple[int, bytes]]) -> pa.Table:
    rows = list(rows)
    return pa.table({"part": pa.array([r[0] for r in rows], pa.int64()), "data": pa.array([r[1] for r in rows], pa.binary())})


def join_blobs(table: pa.Table, *kinds) -> list[np.ndarray]:
    """Columns of all blobs in a group, one after the other."""
    parts = [unpack(d, *kinds) for d in table["data"].to_pylist()]
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, k) for k in kinds]
