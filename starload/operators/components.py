"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours. Each
new hash seed shrinks the graph by a constant factor regardless of topology, so even a chain of n nodes
takes about log n iterations, each over fewer edges than the last. A seed is used for two iterations,
which is enough to contract a star graph of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from starload.operators.dedup import aggregate_by
from starload.operators.joins import lookup_join, lookup_joins
from starload.scratch import frees_its_steps, materialize, materialize_with_metrics


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    materialized, metrics = materialize_with_metrics(
        undirected.distinct(), edges=count("*")
    )
    return materialized, metrics["edges"]


def _node_priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_priority = least(_node_priority("a", seed), _node_priority("b", seed))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_priority.alias("first")
    )
    return aggregate_by(endpoints, ["node"], F.min("first")["node"].alias("component"))


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in `columns` with their component labels, leaving unlabelled nodes unchanged."""
    lookups = {
        (column,): labels.select("node", "component").toDF(column, f"_{column}")
        for column in columns
    }
    relabelled = {column: coalesce(f"_{column}", column) for column in columns}
    return lookup_joins(df, lookups).withColumns(relabelled).select(*df.columns)


@frees_its_steps
def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another by an edge `(a, b)`.

    Each component is labelled with the id of one of its nodes.
    """
    edges, num_edges = _distinct_edges(edges)
    if not num_edges:
        return edges.toDF("node", "component")
    contractions = []
    while num_edges:
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions) // 2)
        )
        contractions.append(representatives)
        edges, num_edges = _distinct_edges(_relabel(edges, representatives, "a", "b"))
    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), labels, "component")
        labels = materialize(labels) if contractions else labels
    return labels


def link_nodes(links: DataFrame) -> DataFrame:
    """Find the components of `(node, link)` rows, where nodes that share a non-null link are connected.

    Each node gets one edge to its link's hub node, so a link shared by n nodes produces only n edges.
    """
    distinct_links = materialize(links.select("node", "link").dropna().distinct())
    hub = F.min(_node_priority("node", seed=0))["node"]
    hubs = aggregate_by(
        distinct_links, ["link"], hub.alias("hub"), count("*").alias("nodes")
    )
    hub_edges = lookup_join(distinct_links, hubs.filter("nodes > 1"), ["link"], "inner")
    return connected_components(hub_edges.selectExpr("node AS a", "hub AS b"))


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` label for `node_col`. An isolated node is its own component."""
    return _relabel(df.withColumn("component", col(node_col)), components, "component")
