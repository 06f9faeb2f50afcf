"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b: long) to the smallest node it is connected with.

    Returns node and component. Two steps alternate until nothing changes: all
    larger neighbours of a node move to its smallest neighbour, then all smaller
    ones do. The number of rounds grows with the logarithm of a component's
    size, not with its diameter. Every step is a minimum and a join, so a node
    with very many neighbours never has them all in one task. Each round is
    checkpointed, so lost executors cost one round. Links of a node to itself
    and repeated links make no difference.
    """
    shared_dir(links.sparkSession)
    down = (
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        both = down.union(down.select("low", "high"))
        stars = _with_least(both).filter("low > high").select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        # `high` is the hub here and `low` its larger neighbour, which moves to the hub's least one.
        inner = _with_least(stars.distinct())
        moved = inner.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        down = moved.filter("high <> low").distinct().checkpoint()
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return down.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state


def _with_least(edges: DataFrame) -> DataFrame:
    """Add to each edge (high, low) the least neighbour of ``high``.

    The join is on a copied key: with both sides dealt out for the join itself,
    adaptive execution can split the rows of a node that has very many.
    """
    least = edges.groupBy("high").agg(F.min("low").alias("least")).select((-F.col("high")).alias("_key"), "least")
    return edges.join(least, -F.col("high") == F.col("_key")).drop("_key")
