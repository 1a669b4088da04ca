"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.written import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node named in ``links`` (``a``, ``b``).

    Each round a node takes the smallest label among its own label's label and its neighbours'
    labels, so labels travel along doubling distances.  Every round is written to the shared
    folder: a lost executor repeats tasks of one round only.  Nothing but the count of nodes
    whose label moved reaches the driver.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("component"), F.lit(True).alias("moved")),
        "labels",
    )
    while not labels.where("moved").isEmpty():
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        jumped = labels.join(parents, "component").select("node", "component", "above")
        near = (
            both.join(jumped.select(F.col("node").alias("b"), "above"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("above").alias("near"))
        )
        lowest = F.least("above", "near")
        labels = written(
            jumped.join(near, "node").select(
                "node", lowest.alias("component"), (lowest != F.col("component")).alias("moved")
            ),
            "labels",
        )
    return labels.select("node", "component")
