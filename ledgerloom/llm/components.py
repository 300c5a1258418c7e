"""Connected components by iterative star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest id it can reach. Root nodes are omitted.

    `edges` has integer columns `high` and `low`, where `low` < `high`. A node's parent is its
    smallest neighbour. Each iteration attaches a node and its smaller neighbours to its grandparent,
    until only stars remain. High-degree nodes only go through partial aggregations and joins whose
    skewed partitions Spark can split.
    """
    high = F.col("high")
    low = F.col("low")
    parent = F.col("parent")
    prev_checksum = None
    while True:
        edges = materialize(edges.distinct())
        # Edge count and endpoint ids never increase, so an unchanged checksum means convergence.
        checksum = edges.agg(
            F.count("*"), F.sum(high.cast("decimal(20)") + low)
        ).first()
        if checksum == prev_checksum or not checksum[0]:
            return edges.select(high.alias("node"), low.alias("component"))
        prev_checksum = checksum
        parents = broadcast_if_small(
            materialize(edges.groupBy(high).agg(F.min(low))), 24
        )
        edges = (
            edges.join(parents.toDF("high", "parent"), "high")
            .join(parents.toDF("parent", "grandparent"), "parent", "left")
            .select(
                F.when(low == parent, high).otherwise(low).alias("high"),
                F.coalesce("grandparent", parent).alias("low"),
            )
        )
