"""Exact duplicates: group by a 128-bit content hash, with the bytes compared inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbias.session import materialize


def content_hash(text: Column) -> Column:
    """MD5 as 16 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text",
                     hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Mark all but one document of each group of identical texts.

    Returns every row of ``docs`` without its text, with ``keep_id`` (the group's ``smallest`` or
    ``largest`` id), ``group_size`` and ``kept``; columns of these names are replaced.  NULL texts
    count as empty.  Rows without an id are never kept unless the whole group has none; rows that
    repeat the kept id with the same text are all kept.

    The texts are compared where they are counted: the aggregate's key holds the hash and the
    text, and each task sends a text only once however often it holds it.  Rows then find their
    group by hash alone.  Only hashes that two different texts share are looked up by text too.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    added = ("keep_id", "group_size", "kept")
    others = [c for c in docs.columns if c not in (*added, text_col)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), text.alias("text")) \
        .withColumn("hash", hash_of(F.col("text")))
    rows = texts.drop("text", "id")

    def groups(of: DataFrame) -> DataFrame:
        return of.groupBy("hash", "text").agg(F.count("*").alias("group_size"), pick("id").alias("keep_id"))

    found = materialize(groups(texts).drop("text"), "exact_groups")
    clashing = materialize(found.groupBy("hash").count().where("count > 1").select("hash"), "hash_clashes")
    if clashing.isEmpty():
        marked = rows.join(found, "hash")
    else:
        shared = texts.join(F.broadcast(clashing) if clashing.count() < 10_000 else clashing, "hash", "left_semi")
        marked = rows.join(found.join(clashing, "hash", "left_anti"), "hash").select("row", "keep_id", "group_size") \
            .unionByName(shared.join(groups(shared), ["hash", "text"]).select("row", "keep_id", "group_size"))
    return marked.select("row.*", "keep_id", "group_size", F.col(f"row.{id_col}").eqNullSafe(F.col("keep_id")).alias("kept"))
