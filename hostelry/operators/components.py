"""Connected components of a graph given as a table of links.

Every round hooks each node to the smallest node next to it, follows those
hooks a few steps (so a long chain shrinks by a constant factor), and replaces
the links by the links between what remains.  The number of rounds grows with
the logarithm of the longest chain, there is no cap on it, and nothing but a
yes/no answer reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.session import materialize


def connected_components(links: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable.  Links from a node to
    itself, links with a null end and repeated links are ignored; an empty
    table of links gives an empty result.
    """
    links = materialize(
        links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") < F.col("b"))).distinct(), "links")
    rounds = []
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        hooks = materialize(ends.groupBy("node").agg(F.min("other").alias("other"))
                            .select("node", F.least("node", "other").alias("up")), "hooks")
        hooks = materialize(_follow(_follow(hooks)), "hooks")
        rounds.append(hooks)
        a, b = (hooks.select(F.col("node").alias(end), F.col("up").alias("up_" + end)) for end in ("a", "b"))
        links = materialize(
            links.join(a, "a").join(b, "b").where("up_a != up_b")
            .select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].withColumnRenamed("up", "component")
    for hooks in rounds[1:]:
        step = hooks.select(F.col("node").alias("component"), "up")
        found = found.join(step, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
    return found


def _follow(hooks: DataFrame) -> DataFrame:
    """Hook every node to what its hook is hooked to."""
    step = hooks.select(F.col("node").alias("up"), F.col("up").alias("next"))
    return hooks.join(step, "up").select("node", F.col("next").alias("up"))
