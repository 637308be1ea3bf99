"""Deal rows out to shards by jump consistent hashing, with column expressions only.

A key's shard depends on nothing but the key and the number of shards, so no table of ranges or
ring points is kept.  Appending a shard moves just the rows that now belong to it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbias.session import materialize

#: Jumps that are followed.  A key needs about ln(shards) of them; the chance that any of 10^12
#: keys needs more than 64 is below 10^-9 even for a million shards, and such a key would still
#: get a stable shard.
JUMPS = 64
#: Rows of one input partition that are numbered together.
RUN_BITS = 20


def shard_of(key: Column, shards: int) -> Column:
    """Shard of an integer key by the jump algorithm; a NULL key counts as 0.

    The key seeds a linear congruential generator modulo 2^64.  Its product exceeds a long, so it
    is kept as an exact decimal.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    modulus = F.lit(Decimal(2 ** 64))
    seed = F.coalesce(key, F.lit(0)).cast("decimal(20,0)")
    seed = F.when(seed < 0, seed + modulus).otherwise(seed).cast("decimal(20,0)")

    def jump(at: Column, _: Column) -> Column:
        state = ((at["state"] * F.lit(Decimal(2862933555777941757)) + 1) % modulus).cast("decimal(20,0)")
        upper = F.floor(state / F.lit(Decimal(2 ** 33))).cast("double")
        to = F.floor((at["to"] + 1).cast("double") * (F.lit(float(2 ** 31)) / (upper + 1))).cast("bigint")
        return F.when(at["to"] >= shards, at).otherwise(F.struct(state.alias("state"), at["to"].alias("shard"), to.alias("to")))

    start = F.struct(seed.alias("state"), F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("to"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, JUMPS))), start, jump)["shard"].cast("int")


def assign_shards(rows: DataFrame, key_col: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard counted from 0 without gaps.

    Columns of these names are replaced; all others stay.  Rows with the same key share a shard,
    and repeated rows have slots of their own.  Rows are numbered in runs, whose sizes are summed
    first, so that no task has to order a whole shard.
    """
    others = [c for c in rows.columns if c not in ("shard", "slot")]
    held = materialize(rows.select(F.struct(*others).alias("row"), shard_of(F.col(key_col), shards).alias("shard"),
                                   F.monotonically_increasing_id().alias("at")), "sharded")
    held = held.withColumn("run", F.shiftright("at", RUN_BITS))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = held.groupBy("shard", "run").count() \
        .select("shard", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "run").orderBy("at")) - 1
    return held.withColumn("inside", inside).join(runs, ["shard", "run"]) \
        .select("row.*", "shard", (F.col("before") + F.col("inside")).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard; big shards are spread over several files."""
    assigned.repartition("shard", F.shiftright("slot", RUN_BITS)).sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
