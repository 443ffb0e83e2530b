"""Connected groups of customers linked through shared account IDs.

Customers are nodes; two customers are linked when an account ID appears
under both. Links are built as a star per account (every owner to the
account's smallest owner), never as all pairs of owners. Components are
found with the alternating Large-Star / Small-Star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014), which converges
in O(log^2 n) rounds whatever the graph's diameter. Each round is two grouped
aggregates and two joins over the edge list. Edges and minima are checkpointed
to the session's checkpoint folder, so lineage stays short, a lost executor only
costs the current step, and the joins read plain tables: Spark can split one
whose node has very many links, which it cannot do below an aggregate.

Only customers with at least one link enter the iteration; everyone else is
a group of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import shared_folder


def account_links(accounts: DataFrame) -> DataFrame:
    """Undirected edges ``(a, b)`` with ``a > b`` between customers sharing an
    account: each owner linked to its account's smallest owner. One exchange
    on accountID serves the de-duplication, the smallest-owner aggregate and
    the join back."""
    pairs = (
        accounts.select("accountID", "customerID")
        .where(F.col("accountID").isNotNull() & F.col("customerID").isNotNull())
        .repartition("accountID")
        .distinct()
    )
    anchors = pairs.groupBy("accountID").agg(F.min("customerID").alias("anchor"))
    return (
        pairs.join(anchors, "accountID", "inner")
        .where(F.col("customerID") != F.col("anchor"))
        .select(F.col("customerID").alias("a"), F.col("anchor").alias("b"))
        .distinct()
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than u re-links to u's smallest neighbourhood member."""
    adj = _both_directions(edges)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return (
        adj.where(F.col("v") > F.col("u"))
        .join(m, "u", "inner")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """u and its smaller neighbours all re-link to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    linked = down.join(m, "u", "inner")
    members = linked.select(F.col("v").alias("a"), "m").unionByName(linked.select(F.col("u").alias("a"), "m"))
    return members.where(F.col("a") != F.col("m")).select("a", F.col("m").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and two checksums that do not depend on their order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count("*"), *sums).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges``; root is the smallest node
    of its component. Rounds go on until one changes nothing."""
    shared_folder(edges.sparkSession)  # fail early without a checkpoint folder
    current = edges.distinct().checkpoint()
    seen = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
        before, seen = seen, _fingerprint(current)
        if seen == before:
            # Converged: every non-root node points straight at its root.
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root"))
            ).distinct()


def group_labels(accounts: DataFrame) -> DataFrame:
    """``(customerID, group_id)`` for every non-null customerID; group_id is the
    smallest customerID of its group."""
    nodes = accounts.select("customerID").where(F.col("customerID").isNotNull()).distinct()
    roots = component_roots(account_links(accounts))
    return nodes.join(roots.withColumnRenamed("node", "customerID"), "customerID", "left").select(
        "customerID", F.coalesce("root", "customerID").alias("group_id")
    )


def customer_groups(accounts: DataFrame) -> DataFrame:
    """``group_labels`` with the number of customers in each group, ``group_size``."""
    labelled = group_labels(accounts)
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id", "inner").select("customerID", "group_id", "group_size")
