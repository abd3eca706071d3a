"""Connected components by repeated contraction.

Each round every node joins the node of lowest random priority within two
steps, and edges are relabelled between the groups that form.  A star collapses
in one round, and a chain shrinks by a constant factor, so the number of rounds
grows with the logarithm of the longest chain; there is no limit on it.  Every
round works on stored tables of edges, whose hot nodes adaptive execution can
split, and only edges between different groups go on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _ranked(node: Column | str, turn: int) -> Column:
    """A node with its priority in this round; the smaller comes first."""
    node = F.col(node) if isinstance(node, str) else node
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))


def _contracted(edges: DataFrame, turn: int) -> DataFrame:
    """(node, label): each node of ``edges`` with the node it joins."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    near = stored(both.groupBy("a").agg(F.least(F.min(_ranked("b", turn)), _ranked("a", turn)).alias("best"))
                  .select(F.col("a").alias("node"), F.col("best.node").alias("near")), "near")
    further = (both.join(near, F.col("b") == F.col("node")).groupBy("a")
               .agg(F.min(_ranked("near", turn)).alias("best")).select("a", F.col("best.node").alias("far")))
    return stored(near.join(further, F.col("node") == F.col("a"))
                  .select("node", F.least(_ranked("near", turn), _ranked("far", turn))["node"].alias("label")), "labels")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    Edges have no direction.  Repeated edges and loops are harmless; an edge
    with a null end is ignored.  Nodes without edges do not come back.
    """
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    live = stored(given.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    steps: list[DataFrame] = []
    while not live.isEmpty():
        labels = _contracted(live, len(steps))
        steps.append(labels)
        ends = [labels.select(F.col("node").alias(end), F.col("label").alias(f"new_{end}")) for end in ("a", "b")]
        live = stored(live.join(ends[0], "a").join(ends[1], "b").where("new_a != new_b")
                      .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
    if not steps:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    final = steps.pop()
    while steps:
        later = final.select(F.col("node").alias("label"), F.col("label").alias("last"))
        final = stored(steps.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label")), "labels")
    smallest = stored(final.groupBy("label").agg(F.min("node").alias("component")), "smallest")
    return final.join(smallest, "label").select("node", "component")


def component_labels(edges: DataFrame, members: DataFrame, member: str = "member", hub: str = "hub") -> DataFrame:
    """(member, label): label is the smallest member id in the member's component.

    ``edges`` holds (member, hub) pairs; members that share a hub are connected.
    ``members`` holds every member id, so that members without hubs come back
    labelled by themselves.
    """
    pairs = stored(edges.select(F.col(member).alias("m"), F.col(hub).alias("h")).distinct(), "pairs")
    first = stored(pairs.groupBy("h").agg(F.min("m").alias("first")), "hubs")
    found = stored(connected_components(pairs.join(first, "h"), "m", "first"), "components")
    return (members.select(F.col(member)).distinct().join(found, F.col(member) == F.col("node"), "left")
            .select(member, F.coalesce("component", member).alias("label")))
