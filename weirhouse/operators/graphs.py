"""Graph reachability and connected components in O(log n) iterations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.joins import join_dimension
from weirhouse.session import materialize, release_materialized, run_concurrently

_ORDERED_PASSES = 2


def _materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


def find_reachable_nodes(
    starts_df: DataFrame, edges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every ``node`` reachable from the start nodes, including the start nodes themselves.

    ``starts_df`` contains the keys and ``node``; ``edges_df`` contains the keys, ``node`` and its
    single ``successor``. Cycles are allowed. Each iteration doubles the distance an edge spans
    (pointer jumping), so a million-node path takes twenty iterations and is never held by a
    single task.
    """
    node_key = [*keys, "node"]
    reached_df, count = _materialize_and_count(starts_df.select(*node_key))
    previous_dfs = [reached_df]
    while True:
        successors_df = reached_df.join(edges_df, node_key).selectExpr(
            *keys, "successor AS node"
        )
        two_hop_df = (
            edges_df.selectExpr(*keys, "node AS _from", "successor AS node")
            .join(edges_df, node_key)
            .selectExpr(*keys, "_from AS node", "successor")
        )
        expanded_df = reached_df.union(successors_df).distinct()
        previous_count = count
        (reached_df, count), edges_df = run_concurrently(
            starts_df.sparkSession,
            [
                partial(_materialize_and_count, expanded_df),
                partial(materialize, two_hop_df),
            ],
        )
        release_materialized(*previous_dfs)
        previous_dfs = [reached_df, edges_df]
        if count == previous_count:
            release_materialized(edges_df)
            return reached_df


def connected_components(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a member of its ``component``.

    ``edges_df`` contains the keys, ``node`` and ``other``; components never span keys. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with
    the lowest hash among itself and its neighbours, forming a smaller graph for the next
    iteration. The graph shrinks geometrically regardless of topology, and a high-degree node's
    neighbours are only ever aggregated. The first two iterations order by node ID instead of
    hash, which resolves any star graph, the most common topology.
    """
    node_key = [*keys, "node"]
    contractions: list[DataFrame] = []
    edges_df, edge_count = _materialize_and_count(_deduplicate_edges(edges_df, keys))
    while edge_count:
        leaders_df = _elect_leaders(edges_df, keys, seed=len(contractions))
        # Pointer jumping to each leader's own leader roughly halves the number of iterations.
        leaders_df = materialize(_compose_labels(leaders_df, leaders_df, keys))
        contractions.append(leaders_df)
        # Relabel both endpoints: replace one with its leader, swap them, and repeat.
        previous_edges_df = edges_df
        for _ in range(2):
            edges_df = join_dimension(edges_df, leaders_df, node_key, "inner").select(
                *keys, F.col("other").alias("node"), F.col("component").alias("other")
            )
        edges_df, edge_count = _materialize_and_count(
            _deduplicate_edges(edges_df, keys)
        )
        release_materialized(previous_edges_df)

    labels_df = edges_df.select(*node_key, F.col("other").alias("component"))
    for leaders_df in reversed(contractions):
        labels_df = _compose_labels(leaders_df, labels_df, keys)
    return labels_df


def _compose_labels(
    first_df: DataFrame, second_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply two label mappings in order. Components missing from the second are left unchanged."""
    mapping_df = second_df.selectExpr(
        *keys, "node AS component", "component AS _onward"
    )
    return join_dimension(first_df, mapping_df, [*keys, "component"]).selectExpr(
        *keys, "node", "coalesce(_onward, component) AS component"
    )


def _deduplicate_edges(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges_df.filter("node != other").select(*keys, *endpoints).distinct()


def _elect_leaders(edges_df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Map each node to the node with the lowest sort key among itself and its neighbours."""

    def build_sort_key(endpoint_col: str) -> Column:
        node_hash = (
            F.lit(0)
            if seed < _ORDERED_PASSES
            else F.xxhash64(F.lit(seed), endpoint_col)
        )
        return F.struct(node_hash.alias("draw"), F.col(endpoint_col).alias("member"))

    sort_keys = build_sort_key("node"), build_sort_key("other")
    return (
        edges_df.select(
            *keys,
            F.least(*sort_keys).alias("_best"),
            F.array("node", "other").alias("_ends"),
        )
        .select(*keys, "_best", F.explode("_ends").alias("node"))
        .groupBy(*keys, "node")
        .agg(F.min("_best")["member"].alias("component"))
    )
