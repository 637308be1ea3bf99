"""Draw documents whose words look like those of a target text collection.

Features are runs of one and two words, hashed into buckets.  A bucket's gain is the logarithm of
how much more common it is in the target than in the documents, and a document's weight is the mean
gain of its features.  Gumbel noise, fixed by a seed and the document's id, turns the highest
weights into a random draw without replacement in proportion to the importance weights.

To emit the features, everything between words collapses to single spaces, and an overlapped scan
finds every run that begins and ends at a word's edge.  Spark sums the buckets of all texts, so only
one row for each bucket reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbias.llm.common import numbered, slices, text_rows
from gridbias.session import materialize

#: Bytes between words: all ASCII but letters and digits.  Capitals are lowered before.
BETWEEN = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@lru_cache(maxsize=4)
def scanners(longest: int) -> tuple:
    """Pattern for what parts words, and one for the runs of each number of words."""
    import regex

    runs = [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(longest)]
    return regex.compile(BETWEEN), runs


def feature_buckets(text: str, buckets: int, longest: int = 2) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its features."""
    between, runs = scanners(longest)
    line = between.sub(b" ", text.encode().lower()).strip(b" ")
    found = [np.fromiter((crc32(m[0]) for m in run.finditer(line, overlapped=True)), np.uint32) for run in runs]
    return len(found[0]), np.concatenate(found) % np.uint32(buckets)


def scan_features(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``id, n_words, n_features, buckets`` per row of ``(id, text)``; the buckets are packed 32-bit or, if that is enough, 16-bit numbers."""
    kind, small = texts.schema["id"].dataType.simpleString(), packed_kind(buckets)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4_000_000):
            words, packed = [], []
            for text in next(text_rows([batch]))[1]:
                number, found = feature_buckets(text, buckets, longest)
                words.append(number)
                packed.append(found.astype(small).tobytes())
            sizes = [len(p) // np.dtype(small).itemsize for p in packed]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                                             names=["id", "n_words", "n_features", "buckets"])

    return texts.mapInArrow(scan, f"id {kind}, n_words bigint, n_features bigint, buckets binary")


def packed_kind(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket over all rows; each task sums its own before Spark adds them up."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(packed, packed_kind(buckets)), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "number"])

    summed = features.select("buckets").mapInArrow(count, "bucket bigint, number bigint").groupBy("bucket").agg(F.sum("number").alias("number"))
    total = np.zeros(buckets, np.int64)
    for row in summed.collect():  # one row for each bucket
        total[row.bucket] = row.number
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between target and documents, with one added to each bucket, rounded down."""
    buckets = len(documents)
    s, t = documents.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def noise(identity: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of seed and id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(identity.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0 ** 32)))


def resample(docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = 10_000, longest: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``share`` percent of the documents with ``least_words`` or more, most like ``target`` first.

    Returns ``id, n_features, weight, score, rank`` for every row; ``rank`` is NULL if the row isn't
    drawn.  A NULL text is an empty one; it has no features and weight 0.  Rows of equal score
    ascend by id, missing ids first; repeated rows are drawn one by one.  Texts are read whole, and
    only the columns named are used.  With an empty target all gains come from the documents alone.
    """
    features = materialize(scan_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), buckets, longest), "features")
    wanted = scan_features(target.select(F.lit(None).cast("int").alias("id"), F.col(text_col).alias("text")), buckets, longest)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gains[np.frombuffer(b, packed_kind(buckets))] for b in batch.column("buckets").to_pylist()]
            weight = [int(g.sum()) // len(g) if len(g) else 0 for g in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight, pa.int64())], names=[*batch.schema.names[:3], "weight"])

    kind = features.schema["id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "scores")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * share // 100
    placed = numbered(scored, [able.desc(), F.col("score").desc(), F.col("id").asc_nulls_first()])
    return placed.select("id", "n_features", "weight", "score", F.when(able & (F.col("place") < drawn), F.col("place") + 1).alias("rank"))
