"""Connected components of an edge list with DataFrame joins.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n)
rounds.  Each round is written to the shared folder, so the plan stays
short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.sources.tables import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    mins = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    # Duplicates are left for the small-star step, which removes them anyway.
    return (
        sym.join(mins, "u").where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(mins, "u")
    moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = mins.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether no node is both a parent and a child: every component is one star.

    After the small-star step every edge points from a node to a smaller
    parent, so a star forest means each node's parent is its component's
    least node; one partial aggregate decides it.
    """
    roles = edges.select(F.col("u").alias("x"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        edges.select(F.col("v").alias("x"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
    both = roles.groupBy("x").agg(F.max("child").alias("child"), F.max("parent").alias("parent"))
    return both.where((F.col("child") == 1) & (F.col("parent") == 1)).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Component label (the least node id) of every node that has an edge.

    ``edges`` has columns ``u`` and ``v`` of one ordered type, such as numbers
    or text.  Returns ``node`` and ``component``; nodes without edges to others
    are their own components and are not listed.
    """
    cur = materialize(edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "edges")
    for _ in range(max_rounds):
        cur = materialize(_small_star(_large_star(cur)), "edges")
        if _is_star_forest(cur):
            break
    else:
        raise RuntimeError("connected components did not converge")
    star = cur.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    roots = star.select(F.col("component").alias("node"), "component").distinct()
    return star.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def forest_roots(parents: DataFrame, max_rounds: int = 64) -> DataFrame:
    """The root above every node of a forest, as ``node`` and ``component``; roots are not listed.

    ``parents`` links each node ``u``, once, to a lesser node ``v``.  Each round
    links nodes to their parent's parent, which halves their way to the root.
    That moves far less than :func:`connected_components`, which takes any links.
    """
    cur = materialize(parents.select("u", "v", F.lit(True).alias("open")), "parents")
    for _ in range(max_rounds):
        above = cur.select(F.col("u").alias("v"), F.col("v").alias("next"))
        moved = cur.where("open").join(above, "v", "left").select(
            "u", F.coalesce("next", "v").alias("v"), F.col("next").isNotNull().alias("open"))
        # A node that has reached its root stays there and is only looked up.
        cur = materialize(moved.unionByName(cur.where(~F.col("open"))), "parents")
        if cur.where("open").isEmpty():
            return cur.select(F.col("u").alias("node"), F.col("v").alias("component"))
    raise RuntimeError("the links are no forest")
