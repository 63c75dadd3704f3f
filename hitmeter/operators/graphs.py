"""Graph operators that group clients by account hierarchy or shared source addresses.

Both jobs need a number of iterations that is logarithmic in the longest path. Each iteration is
materialized to the shared folder, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.operators.groups import with_group_totals
from hitmeter.operators.request_log import deduplicate_requests
from hitmeter.scratch import materialize, materialize_with_metrics


def account_tree_usage(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Return each account's own hits, plus the size and total hits of the subtree rooted at it.

    Accounts in a parent cycle are ancestors of each other, so they share one set of members:
    the cycle and all of its descendants.
    """
    usage = (
        deduplicate_requests(log, "client", "hits")
        .groupBy("client")
        .agg(F.sum("hits").alias("hits"))
    )
    own_hits = F.zeroifnull("hits")
    subtrees = _aggregate_subtrees(
        accounts.join(usage, "client", "left").select(
            "client",
            own_hits.alias("own_hits"),
            F.col("parent_client").alias("ancestor"),
            F.col("client").alias("lowest"),
            F.lit(1).cast("bigint").alias("members"),
            # Avoid overflow: sums in a cycle count accounts repeatedly until they are replaced below.
            own_hits.cast("decimal(38,0)").alias("tree_hits"),
        )
    )
    in_cycle = F.col("reached")
    cycle_labels = subtrees.filter(in_cycle).select(
        F.col("client").alias("ancestor"), "lowest"
    )
    cycle_totals = (
        subtrees.drop("lowest")
        .join(cycle_labels, "ancestor")
        .groupBy("lowest")
        .agg(F.count("*").alias("members"), F.sum("own_hits").alias("tree_hits"))
    )
    cycle_accounts = (
        subtrees.filter(in_cycle)
        .drop("members", "tree_hits")
        .join(cycle_totals, "lowest")
    )
    return (
        subtrees.filter(~in_cycle)
        .unionByName(cycle_accounts)
        .select(
            "client",
            "members",
            "own_hits",
            F.col("tree_hits").cast("bigint"),
            in_cycle.alias("in_loop"),
        )
    )


def _aggregate_subtrees(accounts: DataFrame) -> DataFrame:
    """Aggregate subtrees by pointer doubling, without building the transitive closure.

    Before each iteration, `ancestor` is d levels up, the sums cover descendants fewer than d levels
    down, and `lowest` is the minimum name fewer than d levels up. Each iteration doubles d. At the end,
    only accounts in a cycle are still `reached` from d levels below, and `lowest` identifies the cycle.
    """
    active = materialize(accounts)
    finished = []
    prev_reached_count = None
    while True:
        descendant_totals = active.groupBy(F.col("ancestor").alias("client")).agg(
            F.sum("members").alias("more_members"),
            F.sum("tree_hits").alias("more_hits"),
        )
        ancestor_lookup = active.select(
            F.col("client").alias("ancestor"),
            F.col("ancestor").alias("far_ancestor"),
            F.col("lowest").alias("far_lowest"),
        )
        roots = active.filter(F.col("ancestor").isNull())
        non_roots = active.filter(F.col("ancestor").isNotNull()).join(
            ancestor_lookup, "ancestor", "left"
        )
        doubled = (
            non_roots.unionByName(roots, allowMissingColumns=True)
            .join(descendant_totals, "client", "left")
            .select(
                "client",
                "own_hits",
                F.col("far_ancestor").alias("ancestor"),
                F.least("lowest", "far_lowest").alias("lowest"),
                (F.col("members") + F.zeroifnull("more_members")).alias("members"),
                (F.col("tree_hits") + F.zeroifnull("more_hits")).alias("tree_hits"),
                F.col("more_members").isNotNull().alias("reached"),
                (F.col("lowest") != F.col("far_lowest")).alias("disagreed"),
            )
        )
        materialized, metrics = materialize_with_metrics(
            doubled,
            reached=F.count_if("reached"),
            unnamed=F.count_if(F.col("reached") & F.col("disagreed")),
        )
        if metrics["reached"] in (0, prev_reached_count) and not metrics["unnamed"]:
            return reduce(DataFrame.unionByName, finished, materialized)
        is_active = F.col("reached") | F.col("ancestor").isNotNull()
        finished.append(materialized.filter(~is_active))
        active = materialized.filter(is_active)
        prev_reached_count = metrics["reached"]


def cluster_linked_clients(log: DataFrame) -> DataFrame:
    """Group named clients into clusters that are connected by shared source addresses.

    A cluster's id is its minimum client name. Each client of an address is linked only to that
    address's minimum client, so a gateway with n clients produces n edges.
    """
    address_usage = materialize(
        deduplicate_requests(
            log.filter(F.col("client") != ""), "client", "source_addr", "hits"
        )
        .groupBy("client", "source_addr")
        .agg(F.sum("hits").alias("hits"))
    )
    with_address = address_usage.filter(F.col("source_addr").isNotNull())
    edges = with_group_totals(
        with_address, ["source_addr"], "client", {"peer": (F.min, "client")}
    )
    labels = connected_components(edges.withColumnRenamed("client", "node"))

    members = (
        address_usage.groupBy("client")
        .agg(F.zeroifnull(F.sum("hits")).alias("hits"))
        .join(labels.withColumnRenamed("node", "client"), "client", "left")
        .withColumn("cluster_id", F.coalesce("component", "client"))
    )
    totals = {"cluster_clients": (F.sum, F.lit(1)), "cluster_hits": (F.sum, "hits")}
    return with_group_totals(members, ["cluster_id"], "client", totals).select(
        "client", "cluster_id", *totals
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, omitting that node's own row.

    `input_edges` are undirected pairs of `node` and `peer`. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Adjacency lists are never collected, and a high-degree node's edges are spread over many tasks.
    """
    node = F.col("node")
    peer = F.col("peer")
    min_peer = F.col("smallest")

    def with_min_peer(edges: DataFrame) -> DataFrame:
        return with_group_totals(edges, ["node"], "peer", {"smallest": (F.min, peer)})

    # Every materialized edge points from its larger endpoint to its smaller one.
    edges = materialize(
        input_edges.filter(node != peer)
        .select(F.greatest(node, peer).alias("node"), F.least(node, peer).alias("peer"))
        .distinct()
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.select(node, peer).union(edges.select(peer, node))
        # Connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = materialize(
            with_min_peer(symmetric_edges)
            .filter(peer > node)
            .select(peer.alias("node"), F.least(min_peer, node).alias("peer"))
        )
        # Connect each node and its smaller neighbours to its minimum neighbour.
        small_star = with_min_peer(large_star).select(
            F.when(peer == min_peer, node).otherwise(peer).alias("node"),
            min_peer.alias("peer"),
        )
        edges = materialize(small_star.distinct())
    return edges.select("node", peer.alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller peer has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("peer", "node")).alias("is_greater", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_greater").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").isEmpty()
