"""Placing documents in shards by a hierarchical weighted hash tree.

The tree has regions, regions have racks and racks have shards, each with a
weight. A document draws a number for every region from its id and the
region's name, scaled by the weight, and goes to the best draw; it then does
the same among that region's racks and that rack's shards. A change of
weights below one node moves documents inside that node alone, and a new
region takes documents only into itself, as nobody else's draws change.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlane.llm.common import free_prefix

# Row numbers within a shard are counted in so many slices of it at once.
SLICES = 1024


@dataclass(frozen=True)
class Leaf:
    """One shard: its number, the rack and region that hold it, and their weights."""

    shard: int
    rack: str
    region: str
    weight: float = 1.0
    rack_weight: float = 1.0
    region_weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Leaf]:
    """A tree of equal shards, numbered from 0; a node weighs as many as it holds."""
    return [
        Leaf((r * racks + k) * shards + s, f"{r}/{k}", str(r), 1.0, shards, racks * shards)
        for r in range(regions)
        for k in range(racks)
        for s in range(shards)
    ]


def add_shard(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, as a region of its own: rows move only into it."""
    shard = max(leaf.shard for leaf in tree) + 1
    name = f"own-{shard}"
    return [*tree, Leaf(shard, name, name, weight, weight, weight)]


def _children(nodes: dict[object, float]) -> Column:
    """Literal array of (name, weight) for the nodes that a draw chooses from."""
    return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in nodes.items()])


def _draw(key: Column, level: str, nodes: Column) -> Column:
    """Name of the node with the least exponential draw; a node wins in proportion to its weight."""

    def draw(node: Column) -> Column:
        hashed = F.xxhash64(F.lit(level), node["name"], key)
        uniform = (F.shiftrightunsigned(hashed, 11).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / node["weight"]).alias("at"), node["name"].alias("name"))

    return F.array_min(F.transform(nodes, draw))["name"]


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """Struct (region, rack, shard) that a key is placed in; weights must be positive."""
    regions: dict[object, float] = {}
    racks: dict[str, dict[object, float]] = defaultdict(dict)
    shards: dict[str, dict[object, float]] = defaultdict(dict)
    for leaf in tree:
        regions[leaf.region] = leaf.region_weight
        racks[leaf.region][leaf.rack] = leaf.rack_weight
        shards[leaf.rack][leaf.shard] = leaf.weight
    by_region = F.create_map(*[x for n, below in racks.items() for x in (F.lit(n), _children(below))])
    by_rack = F.create_map(*[x for n, below in shards.items() for x in (F.lit(n), _children(below))])
    # Nested lets: each level's draw is made once and used by the next.
    region = F.transform(F.array(_draw(key, "region", _children(regions))), lambda r: F.struct(r.alias("region")))
    rack = F.transform(
        region, lambda r: F.struct(r["region"].alias("region"), _draw(key, "rack", by_region[r["region"]]).alias("rack"))
    )
    return F.transform(
        rack,
        lambda r: F.struct(
            r["region"].alias("region"),
            r["rack"].alias("rack"),
            _draw(key, "shard", by_rack[r["rack"]]).cast("int").alias("shard"),
        ),
    )[0]


def placement_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What a document draws by: its id; documents without one draw by their text."""
    return F.coalesce(F.col(doc_id).cast("string"), F.concat(F.lit("text:"), F.xxhash64(text).cast("string")))


def assign_shards(docs: DataFrame, tree: list[Leaf], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add region, rack, shard and slot, the row's place in its shard, gapless from 0.

    Slots follow a hash of the id, so they need no sort of a whole shard:
    each shard is cut into a fixed number of hash slices, counted first, and
    rows are numbered within their slice. Equal ids share shard and slice.
    Null texts change nothing; columns named like a new one are replaced.
    """
    key = placement_key(doc_id, text)
    made = ("region", "rack", "shard", "slot")
    own = free_prefix(docs)
    place, order, part, row, start = (own + n for n in ("place", "order", "part", "row", "start"))
    placed = (
        docs.withColumns({place: shard_of(key, tree), order: F.xxhash64(F.lit("slot"), key)})
        .drop(*made)
        .withColumns({n: F.col(f"{place}.{n}") for n in made[:3]})
        .withColumn(part, F.pmod(order, F.lit(SLICES)).cast("int"))
        .drop(place)
    )
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", part).agg(F.count("*").alias(row))
    starts = counts.select("shard", part, F.coalesce(F.sum(row).over(before), F.lit(0)).alias(start))
    within = Window.partitionBy("shard", part).orderBy(order, doc_id)
    # At most SLICES rows for each shard of the tree, so the broadcast is bounded.
    return (
        placed.withColumn(row, F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", part])
        .withColumn("slot", F.col(start) + F.col(row) - 1)
        .select(*[c for c in docs.columns if c not in made], *made)
    )
