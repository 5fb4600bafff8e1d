"""Connected components, and the users that shared session ids link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import shared_folder
from clickstar.sources.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every node of ``edges`` (a, b).

    Labels start as the nodes themselves. Each round every edge offers the smaller label of
    its two ends to both ends, then each node jumps to its label's label, until no label
    changes. Both steps are checkpointed, so lineage stays short and a lost executor costs one
    step at most. Every join then reads stored rows, which lets adaptive execution split a
    node with very many edges or a component with very many nodes.
    """
    shared_folder(edges.sparkSession)
    edges = edges.select("a", "b").checkpoint()
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component")).checkpoint()
    changed = True
    while changed:
        offers = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("offer"))
        lowered = labels.join(offers, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("component")
        ).checkpoint()
        parents = lowered.select(F.col("node").alias("parent"), F.col("component").alias("grand"))
        jumped = lowered.join(parents, F.col("component") == F.col("parent"), "left").select(
            "node", "old", F.least("component", "grand").alias("component")
        ).checkpoint()
        changed = not jumped.where("component != old").isEmpty()
        labels = jumped.select("node", "component")
    return labels


def user_session_components(fact: DataFrame) -> DataFrame:
    """Component of every non-null user in the graph linking users who share a session.

    ``component_id`` is the smallest user id of the component and ``component_size`` its
    number of users. A star per session, from each of its users to the smallest one, keeps
    them connected with one edge per user. Users who share no session never enter the loop.
    """
    members = fact.where("session_id is not null and user_id is not null").select("session_id", "user_id").distinct()
    hubs = members.groupBy("session_id").agg(F.min("user_id").alias("b"), F.max("user_id").alias("top")).where("b != top")
    linked = connected_components(members.join(hubs, "session_id").select(F.col("user_id").alias("a"), "b"))
    sizes = written(linked.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "component-sizes")
    linked = linked.join(sizes, "component").withColumnRenamed("node", "user_id")
    users = fact.where("user_id is not null").select("user_id").distinct()
    return users.join(linked, "user_id", "left").select(
        "user_id",
        F.coalesce("component", "user_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).cast("long").alias("component_size"),
    )
