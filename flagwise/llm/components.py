"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``edges`` (``a``, ``b``).

    Union-find by contraction: each vertex joins the neighbour (or itself) that comes first in a random but fixed
    order, edges move to those parents, and edges within one parent vanish. Every level removes a share of the
    vertices, so there are few. Hot vertices cost little: neighbours are reduced before they are shuffled.
    """
    levels = []
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a")).toDF("id", "other")
        nearest = F.min(F.struct(F.xxhash64("other").alias("h"), F.col("other").alias("id")))
        own = F.struct(F.xxhash64("id").alias("h"), F.col("id").alias("id"))
        parents = both.groupBy("id").agg(nearest.alias("first")).select("id", F.least("first", own)["id"].alias("parent"))
        levels.append(parents := materialize(parents, "parents"))
        moved = (
            edges.join(parents.toDF("a", "pa"), "a")
            .join(parents.toDF("b", "pb"), "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
        )
        edges = materialize(moved, "edges")
        if edges.isEmpty():
            break
    roots = levels.pop()
    while levels:
        above = roots.toDF("parent", "root")
        roots = levels.pop().join(above, "parent", "left").select("id", F.coalesce("root", "parent").alias("parent"))
    smallest = roots.groupBy("parent").agg(F.min("id").alias("component"))
    return materialize(roots.join(smallest, "parent").select("id", "component"), "components")
