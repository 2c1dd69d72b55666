"""Graph algorithms. An undirected graph is represented as an edge DataFrame with `src` and `dst` columns.

Components, cores and chains are computed by iteratively reducing the graph with joins and aggregations.
The number of iterations is logarithmic in the graph size, even for long chains. Each iteration is
materialized to shared scratch storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from cardvigil.primitives.execution import (
    materialize,
    materialize_and_count,
    materialize_result,
)
from cardvigil.primitives.skew import HotKeys, salted_join

_PASSES_IN_NODE_ORDER = 2
_STEPS_BETWEEN_CHECKPOINTS = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as `node` and `neighbour`."""
    return edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("node", "neighbour")
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the `degree` of each `node` that has an edge."""
    return symmetrize_edges(edges).groupBy("node").agg(count("*").alias("degree"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by its minimum node ID.

    Each iteration relabels every node with the minimum of itself and its neighbours. The first iterations
    order by node ID, which contracts stars and cliques quickly. Later ones order by a new hash each time,
    which merges a constant fraction of the nodes of any graph (Boegeholz, Brand and Todor, ICDE 2020).
    """
    return materialize_result(edges.sparkSession, lambda: _contract_edges(edges))


def two_core(edges: DataFrame) -> DataFrame:
    """Return the edges of the 2-core by iteratively removing nodes with fewer than two neighbours.

    Edges must be distinct and have no self-loops. Pruning only leaf nodes is cheap, and is used as long
    as it halves the leaf count. Otherwise an iteration removes entire dangling chains, which always does.
    """
    edges, edge_count = materialize_and_count(edges.select("src", "dst"))
    prev_leaf_count = 4 * edge_count
    while True:
        to_prune, leaf_count = materialize_and_count(
            degrees(edges).filter(col("degree") == 1).select("node")
        )
        if not leaf_count:
            return edges
        if 2 * leaf_count > prev_leaf_count:
            low_degree_nodes = degrees(edges).filter(col("degree") <= 2).select("node")
            chains = connected_components(
                _filter_edges_by_nodes(edges, edge_count, low_degree_nodes, "semi")
            )
            dangling = (
                chains.join(to_prune, "node", "semi").select("component").distinct()
            )
            to_prune = (
                salted_join(chains, dangling, ["component"], "semi", 2 * edge_count)
                .select("node")
                .union(to_prune)
            )
        edges, edge_count = materialize_and_count(
            _filter_edges_by_nodes(edges, edge_count, to_prune, "anti")
        )
        prev_leaf_count = leaf_count


def follow_chains(successors: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start_nodes` by following `next` pointers until null.

    Chains from different start nodes must be disjoint. Uses pointer jumping, doubling the distance each iteration.
    """
    pointers, pointer_count = materialize_and_count(
        successors.select("node", "next").dropna()
    )
    visited = materialize(start_nodes.select("node"))
    while pointer_count:
        next_nodes, next_node_count = materialize_and_count(
            pointers.join(visited, "node", "semi").select("next")
        )
        if not next_node_count:
            break
        visited = visited.union(next_nodes)
        two_hops = salted_join(
            pointers.toDF("node", "via"),
            pointers.toDF("via", "next"),
            ["via"],
            row_count=pointer_count,
        )
        pointers, pointer_count = materialize_and_count(two_hops.select("node", "next"))
    return visited


def personalized_pagerank(
    edges: DataFrame, sources: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the `degree` and `score` of each `node` after `iterations` of a random walk with restart at `sources`.

    Edges must be distinct. Scores sum to 1, or are all 0 if no source is a node of the graph.
    """
    edges = materialize(edges.select("src", "dst"))
    flagged_nodes = degrees(edges).join(
        sources.select("node", lit(True).alias("source")).distinct(), "node", "left"
    )
    nodes = materialize(flagged_nodes)
    source_nodes = nodes.filter("source")
    scores = source_nodes.select(
        "node", lit(1 / max(source_nodes.count(), 1)).alias("score")
    )
    restart_scores = scores.withColumn("score", (1 - damping) * col("score"))

    hot_keys = HotKeys.of(symmetrize_edges(edges), ["node"])
    links = materialize(
        hot_keys.join(symmetrize_edges(edges), nodes.select("node", "degree"))
    )
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_BETWEEN_CHECKPOINTS == 0:
            scores = materialize(scores)
        contributions = hot_keys.join(links, scores).select(
            "neighbour", damping * col("score") / col("degree")
        )
        scores = (
            restart_scores.union(contributions)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
    return nodes.join(scores, "node", "left").select(
        "node", "degree", zeroifnull("score").alias("score")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    edges, edge_count = materialize_and_count(edges.select("src", "dst"))
    label_maps = []
    while edge_count or not label_maps:
        hash_keys = (
            [xxhash64("name", lit(len(label_maps)))]
            if len(label_maps) >= _PASSES_IN_NODE_ORDER
            else []
        )
        candidates = symmetrize_edges(edges).select(
            "node", explode(array("node", "neighbour")).alias("name")
        )
        representative = F.min(struct(*hash_keys, "name"))["name"].alias("name")
        label_map, node_count = materialize_and_count(
            candidates.groupBy("node").agg(representative)
        )
        label_maps.append((label_map, node_count))
        edges, edge_count = materialize_and_count(
            _relabel_edges(edges, edge_count, label_map)
        )

    labels, node_count = label_maps[-1]
    for label_map, node_count in reversed(label_maps[:-1]):
        joined = salted_join(
            label_map, labels.toDF("name", "later"), ["name"], "left", node_count
        )
        labels = joined.select("node", coalesce("later", "name").alias("name"))
    if len(label_maps) <= _PASSES_IN_NODE_ORDER:
        return labels.toDF("node", "component")
    labels = materialize(labels)
    component_ids = labels.groupBy("name").agg(F.min("node").alias("component"))
    return salted_join(labels, component_ids, ["name"], row_count=node_count).drop(
        "name"
    )


def _relabel_edges(
    edges: DataFrame, edge_count: int, label_map: DataFrame
) -> DataFrame:
    hot_keys = HotKeys.of(symmetrize_edges(edges), ["node"], 2 * edge_count)
    for _ in range(2):
        edges = hot_keys.join(edges.toDF("node", "other"), label_map).select(
            "other", "name"
        )
    endpoints = least("other", "name").alias("src"), greatest("other", "name").alias(
        "dst"
    )
    return edges.filter(col("other") != col("name")).select(*endpoints).distinct()


def _filter_edges_by_nodes(
    edges: DataFrame, edge_count: int, nodes: DataFrame, how: str
) -> DataFrame:
    """Return edges with both endpoints in `nodes` (semi join) or with neither endpoint in `nodes` (anti join)."""
    hot_keys = HotKeys.of(symmetrize_edges(edges), ["node"], 2 * edge_count)
    for _ in range(2):
        edges = hot_keys.join(edges.toDF("node", "other"), nodes, how).select(
            "other", "node"
        )
    return edges.toDF("src", "dst")
