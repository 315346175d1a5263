"""Clusters of customers and web ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtrack.sources.store import BatchTable


def _smallest_reachable(edges: DataFrame, table: BatchTable) -> DataFrame:
    """(node, root) of every node in ``edges`` (node, root), root being the smallest node that a chain reaches.

    In each round every node tells its neighbours the smallest node it knows, first those
    above it and then those below, until nothing changes; longer chains take few rounds more.
    Each round is stored in ``table``, and no cluster is gathered in one place.
    """
    now, before = table.rebuild(edges.where("node > root").distinct()), None
    while (state := now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = state
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        above = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        now = table.rebuild(above.distinct())
        least = now.groupBy("node").agg(F.min("root").alias("least"))
        below = now.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        now = table.rebuild(below.union(least).distinct())
    return now


def identity_clusters(links: DataFrame, scratch: str) -> DataFrame:
    """One row per customer and web id of ``links`` with its cluster and the cluster's size.

    The cluster is named by its smallest customer id. Customers of one web id are tied to
    the smallest of them, so that a web id shared by many adds no more pairs than links.
    """
    pairs = links.select("customer_id", "person_id").distinct()
    first = pairs.groupBy("person_id").agg(F.min("customer_id").alias("root"))
    table = BatchTable(links.sparkSession, scratch)
    joined = _smallest_reachable(pairs.join(first, "person_id").select(F.col("customer_id").alias("node"), "root"), table)
    root = F.coalesce("root", "customer_id").alias("cluster_id")
    customers = pairs.select("customer_id").distinct().join(
        joined.withColumnRenamed("node", "customer_id"), "customer_id", "left").select("customer_id", root)
    web_ids = first.withColumnRenamed("root", "customer_id").join(customers, "customer_id")
    members = table.rebuild(
        customers.select(F.lit("customer").alias("member_type"), F.col("customer_id").alias("member_id"), "cluster_id")
        .union(web_ids.select(F.lit("web_id"), "person_id", "cluster_id")))
    sizes = members.groupBy("cluster_id").agg(
        F.count_if(F.col("member_type") == "customer").alias("customers"),
        F.count_if(F.col("member_type") == "web_id").alias("web_ids"))
    return members.join(sizes, "cluster_id").select("member_type", "member_id", "cluster_id", "customers", "web_ids")
