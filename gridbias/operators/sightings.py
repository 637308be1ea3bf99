"""Documents that describe the same sighting under different keys.

Documents match if they agree in species, day and an observer and lie within a kilometre.  Matches
chain, so a sighting is a connected component of documents.  Nearly always few documents agree in
species, day and observer, and those are compared where they meet.  Of more, no pairs are formed:
positions are cut into cubes so small that everything in one belongs together, and only cubes near
each other are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.operators.species import EARTH_KM
from gridbias.session import materialize

#: Side of the blocks, in cubes, that near cubes are looked for in.
BLOCK = 8

#: So many documents of one species, day and observer are compared with each other directly.
FEW = 64

AXES = ("x", "y", "z")


def _clean(name: Column) -> Column:
    return F.lower(F.trim(name))


def located(bronze: DataFrame) -> DataFrame:
    """``_id``, a hash of species, day and one observer, and the position in space, per document and observer.

    Documents that lack one of these have no row.
    """
    lat, lon = F.radians("decimalLatitude"), F.radians("decimalLongitude")
    names = F.array_distinct(F.filter(F.transform(F.split("recordedBy", ";"), _clean), lambda n: n != ""))
    day = F.substring("eventDate", 1, 10)
    valid = F.col("decimalLatitude").between(-90, 90) & F.col("decimalLongitude").between(-180, 180) \
        & day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (_clean(F.col("species")) != "")
    place = F.struct((F.cos(lat) * F.cos(lon) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_KM).alias("y"),
                     (F.sin(lat) * EARTH_KM).alias("z"))
    rows = bronze.where(valid).select("_id", place.alias("at"), day.alias("day"), _clean(F.col("species")).alias("species"), F.explode(names).alias("name"))
    return rows.select("_id", "at", F.unhex(F.md5(F.concat("day", "name", F.lit(";"), "species").cast("binary"))).alias("what"))


def _near(p: Column, q: Column, km: float) -> Column:
    return sum(((p[c] - q[c]) * (p[c] - q[c]) for c in AXES), F.lit(0.0)) <= km * km


def _links(docs: Column, km: float) -> Column:
    """The pairs ``a``, ``b`` of documents in an array that lie within ``km`` of each other."""
    def of(one: Column, n: Column) -> Column:
        others = F.filter(F.slice(docs, n + 2, F.size(docs)), lambda other: _near(one["at"], other["at"], km))
        return F.transform(others, lambda other: F.struct(one["_id"].alias("a"), other["_id"].alias("b")))

    return F.flatten(F.transform(docs, of))


def matches(rows: DataFrame, km: float = 1.0) -> DataFrame:
    """Pairs ``a``, ``b`` of document ids that connect all documents within ``km`` of each other.

    Rows are brought together once.  Groups of more than ``FEW`` are stored in parts of about that
    size, so that none has to fit in one row, and go through cubes.
    """
    number, many = F.count(F.lit(1)).over(Window.partitionBy("what")), F.col("number") > FEW
    part = F.when(many, F.pmod(F.xxhash64("_id"), F.ceil(F.col("number") / FEW)))
    parts = rows.withColumn("number", number).where("number > 1") \
        .groupBy("what", part.alias("part")).agg(F.collect_set(F.struct("_id", "at")).alias("docs"))
    few = F.col("part").isNull()
    stored = materialize(parts.select(F.when(few, _links(F.col("docs"), km)).alias("links"),
                                      *[F.when(~few, F.col(c)).alias(c) for c in ("what", "docs")]), "met")
    large = stored.where("docs is not null").select("what", F.explode("docs").alias("doc")).select("what", "doc.*")
    return stored.select(F.explode("links").alias("link")).select("link.*").where("a != b").unionByName(matches_in_cubes(large, km))


def matches_in_cubes(rows: DataFrame, km: float = 1.0) -> DataFrame:
    """As ``matches``, for any number of documents of one species, day and observer.

    A cube's diagonal is shorter than ``km``, so its documents all match its first one.  A position
    belongs to every block within ``km`` / 2; two positions within ``km`` then share the block that
    their middle lies in.  Inside a block, which has a fixed number of cubes, two cubes are connected
    as soon as one pair of positions is near enough.
    """
    side = km * 0.999 / 3 ** 0.5
    cube = F.struct(*[F.floor(F.col(f"at.{c}") / side).alias(c) for c in AXES])
    cubes = materialize(rows.groupBy("what", cube.alias("cube")).agg(F.min("_id").alias("head"), F.collect_set("at").alias("places")), "cubes")
    inside = rows.withColumn("cube", cube).join(cubes.select("what", "cube", "head"), ["what", "cube"]) \
        .where(F.col("_id") != F.col("head")).select(F.col("_id").alias("a"), F.col("head").alias("b"))

    reach = cubes.select("what", "head", F.explode("places").alias("at"))
    for c in AXES:
        low, high = (F.floor((F.col(f"at.{c}") + d) / (side * BLOCK)) for d in (-km / 2, km / 2))
        reach = reach.withColumn(c, F.explode(F.array_distinct(F.array(low, high))))
    blocks = reach.groupBy("what", *AXES, "head").agg(F.collect_set("at").alias("places")) \
        .groupBy("what", *AXES).agg(F.collect_list(F.struct("head", "places")).alias("cubes")).where(F.size("cubes") > 1)

    first = blocks.select(F.posexplode("cubes").alias("n", "one"), "cubes")
    pairs = first.select("one", F.explode(F.slice("cubes", F.col("n") + 2, F.size("cubes"))).alias("other"))
    close = pairs.where(F.exists("one.places", lambda p: F.exists("other.places", lambda q: _near(p, q, km))))
    return inside.unionByName(close.select(F.col("one.head").alias("a"), F.col("other.head").alias("b"))).where("a != b")


def connected(pairs: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that pairs ``a``, ``b`` connect it to, for every id but the roots.

    Each step ties an id's larger neighbours, then its smaller ones, to the least of them all, which
    shortens chains by half or more; it ends when a step changes nothing.
    """
    def distinct(a: str, b: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = materialize(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = materialize(distinct("b", "least", both.where("b > a").join(least, "a")), "larger")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        links = materialize(distinct("b", "least", joined).unionByName(distinct("a", "least", joined)).distinct(), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("root"))


def duplicate_sightings(bronze: DataFrame, km: float = 1.0) -> DataFrame:
    """Every document that shares its sighting with others: the smallest id among them, their number and that of their keys.

    Copies with the same ``_id`` count once.
    """
    tied = materialize(connected(matches(located(bronze), km)), "tied")
    member = tied.unionByName(tied.select(F.col("root").alias("id"), "root").distinct())
    rows = bronze.select("_id", schemas.KEY).join(member.withColumnRenamed("id", "_id"), "_id").dropDuplicates(["_id"])
    rows = materialize(rows, "members")
    sizes = rows.groupBy("root").agg(F.count(F.lit(1)).alias("documents"), F.count_distinct(schemas.KEY).alias("keys"))
    return rows.join(sizes, "root").select("_id", schemas.KEY, F.col("root").alias("group_id"), "documents", "keys")
