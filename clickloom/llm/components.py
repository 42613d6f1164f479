"""Connected components of any number of nodes, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.storage import written


def connected(members: DataFrame) -> DataFrame:
    """The component of each node of ``members`` (``node`` long, ``team``: nodes of one team are connected).

    Returns ``node`` and ``component``, its smallest node. Labels spread
    through teams, and each label then takes the label of the node it names,
    which halves long chains; both are narrow tables written every round."""
    members = written(members.select("node", "team").distinct(), "members")
    labels = members.groupBy("node").agg(F.first("node").alias("component"))
    while True:
        teams = members.join(labels, "node").groupBy("team").agg(F.min("component").alias("component"))
        spread = written(members.join(teams, "team").groupBy("node").agg(F.min("component").alias("component")), "labels")
        named = spread.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = spread.join(named, "component", "left").select(
            "node", F.coalesce(F.least("further", "component"), "component").alias("component"), F.col("component").alias("was")
        )
        after = written(after, "labels")
        before, labels = labels, after.select("node", "component")
        if before.join(after.withColumnRenamed("component", "now"), "node").where("component <> now").isEmpty():
            return labels
