"""Merkle manifest of a dataset, with a proof for every row.

Each row has a digest, its leaf.  The leaves of one group (a source) are hashed together in runs of
sixteen, and so are the digests that come out of it, until one is left: the group's subroot.  The
subroots are hashed in the same way to the root, which stands for the whole dataset.  A row's proof
holds the digests beside it on the way up, so that a holder of the root can check the row without
any other row.

Proofs come from pointer jumping.  Every node above the leaves starts with the digests beside it
and a pointer to its parent.  Each round joins the nodes with themselves: a node appends what its
ancestor holds and takes over that one's pointer, which doubles the distance.  The number of rounds
is the logarithm of the tree's height.  A leaf then takes over what its parent holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbias.llm.common import numbered
from gridbias.session import materialize

#: Nodes hashed together.
FAN = 16
#: Number of the tree above the subroots; groups are numbered from 0.
TOP = -1
STEP = "struct<before: string, after: string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) over values: ``-`` for NULL, else the number of UTF-8 bytes, a colon and the value."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Root that a leaf leads to with the digests of a proof."""
    return F.aggregate(proof, leaf, lambda found, step: F.sha2(F.concat(step.before, found, step.after).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) over all digests of a proof, level by level and left to right."""
    text = F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")
    return F.sha2(text.cast("binary"), 256)


def beside(digests: Column, at: Column) -> Column:
    """The digests left and right of a place in a run."""
    left, right = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(FAN))
    return F.struct(F.array_join(left, "").alias("before"), F.array_join(right, "").alias("after"))


def node(tree: Column, level: Column, place: Column, size: Column) -> Column:
    """Name of a node by its place among ``size`` nodes of its level; a subroot is a leaf of the tree above."""
    return F.when((size == 1) & (tree != TOP), F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), tree.alias("place"))) \
        .otherwise(F.struct(tree.alias("tree"), level.alias("level"), place.alias("place")))


def hash_runs(nodes: DataFrame, level: int) -> DataFrame:
    """Parents of all nodes that aren't alone in their tree, with the members of their run."""
    run = F.floor(F.col("place") / FAN).alias("run")
    members = F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members")
    found = nodes.where("size > 1").groupBy("tree", "size", run).agg(members)
    return found.select("tree", F.lit(level).alias("level"), F.col("run").alias("place"), F.ceil(F.col("size") / FAN).alias("size"),
                        F.sha2(F.array_join("members.digest", "").cast("binary"), 256).alias("digest"), "members")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """Levels of nodes above ``(tree, place, size, digest, row)``, each written, until every tree has one node."""
    levels, nodes = [], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(materialize(hash_runs(nodes, len(levels) + 1), "tree_level"))
        nodes = levels[-1].withColumn("row", F.lit(None).cast(leaves.schema["row"].dataType))
        largest = -(-largest // FAN)
    return levels


def links(parents: DataFrame) -> DataFrame:
    """For each child of some parents: a pointer to its parent and the digests beside it."""
    up = node(F.col("tree"), F.col("level"), F.col("place"), F.col("size"))
    children = parents.select("tree", "level", "place", up.alias("up"), F.col("members.digest").alias("digests"),
                              F.posexplode("members.digest").alias("at", "digest"))
    name = F.struct("tree", (F.col("level") - 1).alias("level"), (F.col("place") * FAN + F.col("at")).alias("place"))
    return children.select(name.alias("node"), "up", F.array(beside(F.col("digests"), F.col("at"))).alias("steps"),
                           F.when(F.col("tree") == TOP, F.when(F.col("level") == 1, F.col("digest"))).alias("subroot"))


def jump(nodes: DataFrame) -> DataFrame:
    """Double the distance of every pointer."""
    far = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("found"))
    return nodes.join(far, "up", "left").select(
        "node", F.col("next").alias("up"), F.concat("steps", F.coalesce("more", F.array().cast(f"array<{STEP}>"))).alias("steps"),
        F.coalesce("subroot", "found").alias("subroot"))


def prove_rows(docs: DataFrame, leaf: Column, claimed: Column | None = None,
               id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Build the tree over all rows and prove each: ``id, leaf, claimed, subroot, root, proof``.

    ``leaf`` is a row's digest, and ``claimed`` one that somebody else presents for the same place
    (by default the leaf), to be checked with ``fold(claimed, proof) == root``.  Within a group rows
    ascend by id, then by leaf; missing ids and the missing group come first.  Repeated rows are
    leaves of their own.  An empty table has no root and gives no rows; a lone row is its own root
    with an empty proof.  Other columns of ``docs`` are ignored.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("part_of"), leaf.alias("digest"),
                                   (leaf if claimed is None else claimed).alias("claimed")), "leaves")
    order = [F.col(c).asc_nulls_first() for c in ("part_of", "id", "digest")]
    groups = numbered(rows.groupBy("part_of").agg(F.count(F.lit(1)).alias("size")), order[:1])
    groups = materialize(groups.withColumnRenamed("place", "tree"), "groups")
    placed = numbered(rows, order, ["part_of"]).alias("a").join(groups.alias("b"), F.col("a.part_of").eqNullSafe(F.col("b.part_of")))
    leaves = placed.select("tree", "place", "size", "digest", F.struct("id", "claimed").alias("row"))

    inner = grow(leaves)
    lone = leaves.where("size = 1").select("tree", F.array(F.struct("place", "digest", "row")).alias("members"))
    subroots = reduce(DataFrame.unionByName, [n.where("size = 1").select("tree", "digest") for n in [*inner, leaves]])
    number = groups.count()
    top = grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(number).cast("long").alias("size"),
                               "digest", F.lit(None).cast("int").alias("row")))
    head = (top[-1] if top else subroots.withColumn("place", F.col("tree"))).first()
    root = head.digest if head else None

    # The root points nowhere; in a dataset of one group it is that group's subroot.
    first = (F.lit(TOP).cast("long").alias("tree"), F.lit(len(top)).alias("level"), F.lit(0).cast("long").alias("place"))
    nodes = docs.sparkSession.range(1).select(F.struct(*first).alias("node"), F.lit(None).cast("struct<tree:bigint,level:int,place:bigint>").alias("up"),
                                              F.array().cast(f"array<{STEP}>").alias("steps"), F.lit(None if top else root).cast("string").alias("subroot"))
    nodes = reduce(DataFrame.unionByName, [nodes, *map(links, [*inner[1:], *top])])
    for _ in range((len(inner) + len(top)).bit_length()):
        nodes = materialize(jump(nodes), "proofs")

    runs = [lone.select(node(F.col("tree"), F.lit(0), F.lit(0).cast("long"), F.lit(1)).alias("node"), "members", F.lit(True).alias("alone"))]
    for parents in inner[:1]:
        runs.append(parents.select(node(*map(F.col, ("tree", "level", "place", "size"))).alias("node"), "members", F.lit(False).alias("alone")))
    found = reduce(DataFrame.unionByName, runs).join(nodes, "node").select(
        "alone", "steps", "subroot", F.col("members.digest").alias("digests"), F.posexplode("members").alias("at", "member"))
    own = F.when(F.col("alone"), F.array().cast(f"array<{STEP}>")).otherwise(F.array(beside(F.col("digests"), F.col("at"))))
    return found.select("member.row.id", F.col("member.digest").alias("leaf"), "member.row.claimed", "subroot",
                        F.lit(root).cast("string").alias("root"), F.concat(own, "steps").alias("proof"))
