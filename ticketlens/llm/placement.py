"""Place rows on shards by weighted draws down a tree of regions, racks and shards.

At each level every child draws a waiting time from the row's key, shorter on
average the greater its weight, and the first one wins.  A child's draw depends
on nothing but the key, its own name and its own weight.  So if a subtree's
weight changes, rows move only into it (if it grew) or out of it (if it shrank).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Region, then rack, then shard number, with the shard's weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards, numbered from 0: so many regions, racks in each region and shards in each rack."""
    rack = lambda first: {shard: 1.0 for shard in range(first, first + shards)}
    return {f"region {r}": {f"rack {k}": rack((r * racks + k) * shards) for k in range(racks)} for r in range(regions)}


def with_region(tree: Tree, name: str, racks: dict[str, dict[int, float]]) -> Tree:
    """``tree`` with one more region, which takes rows from all others and moves none between them."""
    if name in tree:
        raise ValueError(f"the tree has a region {name!r} already")
    return {**tree, name: racks}


def weight(tree: dict | float) -> float:
    return sum(map(weight, tree.values())) if isinstance(tree, dict) else float(tree)


def first_of(children: Column, key: Column) -> Column:
    """The child that wins the draw for ``key``: its waiting time is exponential, with its weight as the rate."""

    def wait(child: Column) -> Column:
        # 53 bits of hash, moved off 0 and 1.
        chance = (F.shiftrightunsigned(F.xxhash64(child["name"], key), 11) + 0.5) / F.lit(2.0**53)
        return F.struct((-F.log(chance) / child["weight"]).alias("wait"), child.alias("child"))

    return F.array_min(F.transform(children, wait))["child"]


def place(docs: DataFrame, tree: Tree, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``region``, ``rack`` and ``shard``, which follow from the id and the tree alone.

    Children without weight get no rows.  Rows with one id, or with a null id,
    share a shard.  Texts are not read, so their length doesn't matter.  Columns
    named like the three new ones are replaced.  No rows give no rows.
    """
    tree = {region: {rack: {s: w for s, w in shards.items() if w > 0} for rack, shards in racks.items() if weight(shards) > 0} for region, racks in tree.items() if weight(racks) > 0}
    if not tree:
        raise ValueError("no shard has a weight")

    def child(name: str, subtree, **more: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(weight(subtree)).alias("weight"), *(column.alias(key) for key, column in more.items()))

    regions = F.array(*(
        child(region, racks, label=F.lit(region), racks=F.array(*(
            child(f"{region}/{rack}", shards, label=F.lit(rack), shards=F.array(*(
                child(f"{region}/{rack}/{shard}", w, shard=F.lit(shard).cast("int")) for shard, w in shards.items())))
            for rack, shards in racks.items())))
        for region, racks in tree.items()))
    key = F.col(id_col)
    rows = docs.withColumn("__region", first_of(regions, key)).withColumn("__rack", first_of(F.col("__region.racks"), key))
    return rows.withColumns({
        "region": F.col("__region.label"),
        "rack": F.col("__rack.label"),
        "shard": first_of(F.col("__rack.shards"), key)["shard"],
    }).drop("__region", "__rack")
