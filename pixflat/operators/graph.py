"""Graph algorithms over edge lists, as iterated DataFrame joins.

Connected components: in each round every node hands the smallest label among its neighbours to itself and to the
node that its own label names, and then follows its label's label. Handing labels to the
named node merges whole trees at once, so rounds grow with the logarithm of the component's
diameter. Every round is checkpointed to the session's shared checkpoint folder, so a lost
executor recomputes at most one round. Hubs (one account linked to a tenth of all others)
are handled by map-side partial aggregation of the minimum and by AQE's skew-join splitting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.session import setting

STEPS_A_ROUND = 5  # of the rank, before it is asked whether they suffice


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node with an edge: the component is the smallest node
    id (binary order) reachable from it. Self-edges are allowed."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("m"))
        offers = labels.join(near, "node").select("node", "label", F.least("label", "m").alias("m"))
        heard = offers.select("node", "m").union(offers.select(F.col("label").alias("node"), "m"))
        merged = heard.groupBy("node").agg(F.min("m").alias("label"))
        parent = merged.select(F.col("node").alias("p"), F.col("label").alias("pl"))
        jumped = merged.join(parent, merged["label"] == parent["p"]).select("node", F.least("label", "pl").alias("label"))
        new = jumped.checkpoint()
        old = labels.withColumnRenamed("label", "old")
        changed = not new.join(old, "node").where(F.col("label") != F.col("old")).isEmpty()
        labels = new
        if not changed:
            return labels.select("node", F.col("label").alias("component"))


def flow_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0004) -> DataFrame:
    """``node, rank`` of the nodes in ``src, dst, weight``: the share of time that a walker spends
    there who follows an edge, chosen by weight, with probability ``damping`` and otherwise, or
    where no edge leads on, starts again at any node.

    The ranks are proportional to how often walks from every node pass a node before they start
    again. Each step of all walks adds to them, so those that end at a node without
    outgoing edges need no further care. The steps end once one brings no node more than
    ``tolerance`` of what every node has from its own walk. All later steps together then add at
    most that share to any node, however small its rank.

    The edges are dealt out by their source once and stay there. A step shuffles only what is
    on its way, so nodes that no walk reaches any more take part in no further one.
    """
    out = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total") * damping).alias("share"))
    with setting(edges.sparkSession, "spark.sql.adaptive.enabled", "false"):  # adaptive plans don't tell how their rows are dealt out
        links = shares.repartition("src").sortWithinPartitions("src").checkpoint()
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    steps = [nodes.select("node", F.lit(1.0).alias("step")).checkpoint()]
    while not steps[-1].where(F.col("step") > tolerance).isEmpty():
        for _ in range(STEPS_A_ROUND):
            sent = links.join(steps[-1], links["src"] == steps[-1]["node"])
            moved = sent.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("step") * F.col("share")).alias("step"))
            steps.append(moved.checkpoint())
    visits = reduce(DataFrame.union, steps).groupBy("node").agg(F.sum("step").alias("visits")).checkpoint()
    whole = visits.agg(F.sum("visits").alias("whole"))
    return visits.join(F.broadcast(whole)).select("node", (F.col("visits") / F.col("whole")).alias("rank"))
