"""Token ids as Parquet list columns, in id order, for selective reads.

Each row holds one document: its id, its number of tokens and its ids as a list.  Files follow
the order of the document ids, and row groups and pages are kept small enough that a reader who
wants a range of documents, or only the token counts, skips the rest by column, by row-group
statistics and by the page index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridbias.llm.common import slices, text_rows
from gridbias.llm.tokens import file_encoder

#: Ids repeat, so a dictionary packs them into as many bits as the vocabulary needs; a column
#: chunk whose dictionary grows too large goes on with delta encoding (writer version 2).
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write ``(id, n_tokens, ids)`` files in ascending id order.

    ``end_id`` closes each document.  A NULL text is an empty one and yields the end id alone.
    Documents that share an id, or have none, keep one row each; those without come first.
    Other columns of ``docs`` are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer)
        for batch in slices(batches):
            ((_, texts),) = text_rows([batch])
            packed = [p + end for p in encoder.pack(texts)]
            sizes = np.array([len(p) // 4 for p in packed], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), values)],
                names=["id", "n_tokens", "ids"])

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, f"id {kind}, n_tokens bigint, ids array<int>") \
        .write.options(**LAYOUT).parquet(path)


def stored(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Columns of the token files, with the ``file`` and ``row`` that hold each document."""
    return spark.read.parquet(path).select(*columns, F.col("_metadata.file_path").alias("file"),
                                           F.col("_metadata.row_index").alias("row"))


def starts(spark: SparkSession, path: str, rows: DataFrame | None = None) -> DataFrame:
    """Per document ``(id, n_tokens, file, row)`` and ``start``, the number of ids stored before it.

    Only the counts are read.  ``rows`` may hold these columns with more beside them, as
    ``checksums`` returns them; ``start`` is then added there.  Sums run inside each file, and the
    files' own totals then shift them.
    """
    files = stored(spark, path, "n_tokens").groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = stored(spark, path, "id", "n_tokens") if rows is None else rows
    return (rows.withColumn("inner", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, "file").withColumn("start", F.col("base") + F.col("inner")).drop("base", "inner"))


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``(id, n_tokens, file, row)`` and ``ids_crc32``, the CRC-32 of its stored ids.

    The ids are taken as little-endian unsigned 32-bit integers.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            cuts = lists.offsets.to_numpy() * 4
            sums = [crc32(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])

    kept = ["id", "n_tokens", "file", "row"]
    rows = stored(spark, path, "id", "n_tokens", "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"id {kind}, n_tokens bigint, file string, row bigint, ids_crc32 bigint")
