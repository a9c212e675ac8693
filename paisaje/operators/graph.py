"""Graph operators on name graphs, as iterative DataFrame jobs.

Each round is one join plus one aggregation; the state is checkpointed every
round so lineage stays one round deep, and only a single changed-row count
reaches the driver to decide termination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edge_sum(edges: DataFrame):
    """One row that changes whenever the edge set does."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """(vertex, component) with component = the smallest vertex of its component.

    Two alternating steps tie every vertex's neighbours to the smallest
    vertex among them, first the larger neighbours, then the smaller ones,
    until the edges no longer change: each component is then a star around
    its smallest vertex.  Rounds grow with the logarithm of the longest path,
    and no step gathers a vertex's neighbours in one place.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull())
    current = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = _edge_sum(current)
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        loops = current.where("u = v")
        current = larger.unionByName(loops).distinct().checkpoint()
        lowest = current.groupBy("u").agg(F.min("v").alias("m"))
        smaller = current.join(lowest, "u")
        current = smaller.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _edge_sum(current)
        if after == before:
            break
        before = after
    centres = current.select(F.col("v").alias("u"), "v")
    return current.unionByName(centres).groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("component"))


def _jump(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk from every ``u`` along its one edge (u, v): (start, at, steps) of walks that end, and of those that never do.

    Each round joins the walks with themselves and so doubles their length.
    The nodes along a walk end one step apart, so once a round ends no walk,
    those left run in circles.
    """
    starts = edges.select(F.col("u").alias("v"), F.lit(False).alias("done"))
    walks = edges.join(starts, "v", "left").select(
        F.col("u").alias("start"), F.col("v").alias("at"), F.lit(1).cast("long").alias("steps"),
        F.coalesce("done", F.lit(True)).alias("done")).checkpoint()
    left, before = walks.where("not done").count(), None
    while left and left != before:
        ahead = walks.select(F.col("start").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"), F.col("done").alias("end"))
        further = walks.where("not done").join(ahead, "at").select(
            "start", F.col("next").alias("at"), F.least(F.col("steps") + F.col("more"), F.lit(1 << 62)).alias("steps"), F.col("end").alias("done"))
        walks = walks.where("done").unionByName(further).checkpoint()
        before, left = left, walks.where("not done").count()
    return walks.where("done").drop("done"), walks.where("not done").drop("done")


def _on_cycles(walks: DataFrame) -> DataFrame:
    """The nodes (u) on cycles, given endless walks (start, at): where walks can still be once they are long enough."""
    here = walks.select("start", "at")
    n, before = here.select("at").distinct().count(), None
    while n != before:
        here = here.join(here.select(F.col("start").alias("at"), F.col("at").alias("next")), "at").select(
            "start", F.col("next").alias("at")).checkpoint()
        before, n = n, here.select("at").distinct().count()
    return here.select(F.col("at").alias("u")).distinct()


def follow_chains(mapping: DataFrame, src: str, dst: str) -> DataFrame:
    """Follow ``src -> dst`` from every ``src`` until a name that is no ``src``.

    Returns (start, final, steps, cycle).  Where a walk comes back to a name,
    it is a cycle: final is null and steps counts the replacements made before
    the repeat.  Each ``src`` has one ``dst``.  Rounds grow with the logarithm
    of the longest chain.
    """
    edges = mapping.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    ended, endless = _jump(edges)
    found = ended.select("start", F.col("at").alias("final"), "steps", F.lit(False).alias("cycle"))
    if endless.isEmpty():
        return found
    nodes = _on_cycles(endless).checkpoint()
    rings = connected_components(edges.join(nodes, "u"), "u", "v")
    sizes = rings.join(rings.groupBy("component").agg(F.count("vertex").alias("size")), "component").select("vertex", "size")
    tails, _ = _jump(edges.join(endless.select(F.col("start").alias("u")), "u", "left_semi").join(nodes, "u", "left_anti"))
    entered = tails.select("start", "at", "steps").unionAll(nodes.select("u", "u", F.lit(0).cast("long")))
    return found.unionByName(entered.join(sizes, F.col("at") == F.col("vertex")).select(
        "start", F.lit(None).cast("string").alias("final"), (F.col("steps") + F.col("size") - 1).alias("steps"),
        F.lit(True).alias("cycle")))
