"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``a`` and ``b`` in, one row ``(node, component)`` per linked node out; the component is
    named by its smallest node.

    Each step looks at every node's first neighbour in a random order, drawn anew for the step, and at that one's first
    neighbour.  The node follows the earlier of the two, and the graph is contracted along these steps.  It
    shrinks by a constant factor, long chains included, and a star of any size to one node.  Only
    minima are grouped, so a node with very many links is reduced before the shuffle.
    """
    links = links.select("a", "b").where("a <> b")
    steps: list[DataFrame] = []
    while True:
        salt = F.lit(len(steps))
        ends = links.union(links.select("b", "a"))
        first = written(ends.toDF("node", "next").groupBy("node")
                        .agg(F.min(F.struct(F.xxhash64("next", salt).alias("order"), "next")).alias("first")),
                        "component-firsts")
        second = first.select(F.col("node").alias("next"), F.col("first").alias("second"))
        follows = written(first.join(second, F.col("first.next") == second["next"])
                          .select("node", F.least("first", "second")["next"].alias("next")), "component-step")
        steps.append(follows)
        links = written(links.join(follows.toDF("a", "first"), "a").join(follows.toDF("b", "second"), "b")
                        .where("first <> second")
                        .select(F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b"))
                        .distinct(), "component-links")
        if links.isEmpty():
            break
    found = steps[0].toDF("node", "root")
    for step in steps[1:]:
        found = (found.join(step.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    found = written(found, "component-roots")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")


def with_more_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components (``node``, ``component``) after more links, which may have new nodes.  Only the graph of
    components is searched again."""
    ends = (links.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
            .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))
    merged = written(connected_components(written(ends.distinct(), "component-links")), "component-roots")
    old = (groups.join(merged.toDF("component", "merged"), "component", "left")
           .select("node", F.coalesce("merged", "component").alias("component")))
    return old.union(merged.join(groups.select("node"), "node", "left_anti"))
