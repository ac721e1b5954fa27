"""Connected components of a graph that may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked ``id`` with the smallest id it reaches, ``component``.

    Each pass gives a node the least label among its neighbours' and then the label of
    that label, which halves the way; passes end when no label changes.
    """
    both_ways = F.array(*(F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x, y in ((a, b), (b, a))))
    edges = cut_lineage(links.select(F.inline(both_ways)).distinct())
    labels = edges.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("component"))
    while True:
        labels = cut_lineage(labels)
        near = edges.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(
            F.min("component").alias("least"))
        hooked = labels.join(near, "id").select("id", F.least("component", "least").alias("component"))
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("onward"))
        after = cut_lineage(hooked.join(onward, "component").select("id", F.least("component", "onward").alias("component")))
        if not after.join(labels, ["id", "component"], "left_anti").take(1):
            return after
        labels = after
