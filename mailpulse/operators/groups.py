"""Contacts that belong together: valid addresses linked by shared booking locators.

Two addresses are linked when rows with the same locator carry them. The
groups are the connected components of that graph. Listing every pair of
addresses within a locator would grow with the square of the booking size
(the agency mailbox alone shares locators with a large share of all
guests), so each locator is contracted to a star around one of its
addresses instead: one edge per distinct (address, locator) pair.

Components are found with the alternating large-star / small-star
algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014), which converges in O(log^2 n) rounds. Every round is
a grouped minimum and a join on the node id. No task ever holds a whole
component: the grouped minimum also counts a node's edges, and the few
nodes with very many are sent to the edges instead of the edges to them.
Each round's edges are checkpointed to the shared folder to keep lineage
short. The edge set is final when every edge points at a node that has no
edge of its own (all components are stars around their smallest node), an
exact test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.sources.workspace import cut_lineage


# Rows of one key that a join still brings together in one task.
_ROWS_TOGETHER = 100_000


def _join_counted(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and, as ``n``, how many of ``rows`` have it.

    Keys of more than ``_ROWS_TOGETHER`` rows are few, at most one per so many
    rows, so they are broadcast and their rows stay where they are. Both inputs
    are read twice and should be checkpoints or cheap to make from one.
    """
    heavy = F.broadcast(table.where(F.col("n") > _ROWS_TOGETHER).drop("n"))
    light = rows.join(heavy.select(key), key, "left_anti").join(table.where(F.col("n") <= _ROWS_TOGETHER).drop("n"), key)
    return rows.join(heavy, key).unionByName(light)


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("n"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to u's smallest neighbour-or-self."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = cut_lineage(_min_neighbour(both)).withColumn("m", F.least("m", "src"))
    out = _join_counted(both, m, "src").where(F.col("dst") > F.col("src"))
    # Duplicates are removed by the small-star step that always follows.
    return out.select(F.col("dst").alias("src"), F.col("m").alias("dst")).where(
        F.col("src") != F.col("dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    m = cut_lineage(_min_neighbour(oriented))
    joined = _join_counted(oriented, m, "src")
    to_min = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_to_min = m.select("src", F.col("m").alias("dst"))
    return (
        to_min.unionByName(self_to_min)
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no node is both the source and the target of an edge.

    One aggregation over the nodes, partially combined before its shuffle.
    """
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in"))
    )
    both = ends.groupBy("node").agg(F.max("out").alias("out"), F.max("in").alias("in"))
    return both.where((F.col("out") == 1) & (F.col("in") == 1)).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Component label (the smallest node id) of every node in ``edges``.

    ``edges`` has columns src and dst of one orderable type (64-bit ids
    here). Output: node, label.
    """
    current = cut_lineage(
        edges.select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        ).where(F.col("src") != F.col("dst")).distinct()
    )
    for _ in range(max_rounds):
        current = cut_lineage(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Every edge now points from a node to its component's smallest node.
    return current.select(F.col("src").alias("node"), F.col("dst").alias("label"))


def locator_contact_groups(classified: DataFrame, locator_column: str = "Localizador") -> DataFrame:
    """Group valid addresses linked by shared locators.

    Output (email, group_id, group_size): group_id is the smallest address
    of the group by code point, group_size the number of addresses in it.
    NULL and empty locators never link; an address sharing no locator is a
    group of one.

    Each locator is first contracted to a star: every address on it is
    linked to one address of the locator (a grouped minimum joined back, one
    edge per address and locator, never a pair per two addresses). Those
    edges connect exactly the same addresses as the locators do, and only
    addresses that share a booking with another address take part in the
    iterative rounds. The rounds work on 64-bit address ids, assigned once
    and checkpointed, rather than on the address text.
    """
    loc = F.col(f"`{locator_column}`")
    # The source is read once: every distinct (address, locator) pair.
    pairs = cut_lineage(
        classified.where(F.col("key").isNotNull())
        .select(F.col("key"), F.when(loc != F.lit(""), loc).alias("_locator"))
        .distinct()
    )
    ids = cut_lineage(
        pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id())
    )
    memberships = cut_lineage(
        _join_counted(pairs.where(F.col("_locator").isNotNull()), ids, "key").select("id", "_locator")
    )
    first = cut_lineage(memberships.groupBy("_locator").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("n")))
    edges = (
        _join_counted(memberships, first, "_locator")
        .where(F.col("id") != F.col("_first"))
        .select(F.col("id").alias("src"), F.col("_first").alias("dst"))
    )
    labels = connected_components(edges)
    labelled = cut_lineage(
        ids.join(labels.select(F.col("node").alias("id"), "label"), "id", "left").select(
            F.col("key").alias("email"),
            # A component's centre has no edge of its own and labels itself.
            F.coalesce("label", "id").alias("label"),
        )
    )
    sizes = cut_lineage(labelled.groupBy("label").agg(F.min("email").alias("group_id"), F.count(F.lit(1)).alias("n")))
    return _join_counted(labelled, sizes.withColumn("group_size", F.col("n")), "label").select(
        "email", "group_id", "group_size"
    )
