"""Connected components of a graph with string or numeric node IDs.

Edges are redirected to the minimum node by alternating large-star and small-star steps (Kiveris
et al., "Connected Components in MapReduce and Beyond", 2014), so the number of iterations is
logarithmic in the longest path. Before each iteration, every task runs a local union-find on each
of its Arrow batches, which lets small graphs converge immediately.
"""

from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from barwright.operators.skew import with_group_aggregate
from barwright.sources.scratch import checkpoint


def find_component_roots(links: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in a batch of edges to its component's minimum node using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in links:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = find_component_roots(
            zip(batch["node"].to_pylist(), batch["parent"].to_pylist())
        )
        children = [node for node, root in roots.items() if node != root]
        if children:
            yield pa.record_batch(
                [children, [roots[node] for node in children]], batch.schema
            )


def _contract_edges(links: DataFrame) -> DataFrame:
    """Return edges with the same connectivity, each pointing from a node to a smaller one."""
    distinct_edges = links.filter("node != parent").distinct()
    return checkpoint(distinct_edges.mapInArrow(_merge_batches, distinct_edges.schema))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = links.union(links.select("parent", "node")).toDF("centre", "neighbour")
    stars = with_group_aggregate(
        neighbours, ["centre"], "least", F.min, "neighbour", "neighbour"
    )
    larger_neighbours = stars.filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(least, centre) AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    stars = with_group_aggregate(links, ["node"], "least", F.min, "parent", "parent")
    return stars.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node is either a root or the child of exactly one root, but not both."""
    assignments = links.selectExpr(
        "stack(2, node, parent, parent, parent) AS (node, root)"
    )
    conflict_flags = assignments.groupBy("node").agg(
        expr("min(root) != max(root) AS disputed")
    )
    return conflict_flags.filter("disputed").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node (``parent``).

    The minimum node of a component has no output row of its own.
    """
    links = _contract_edges(links.toDF("node", "parent"))
    while not _has_converged(links):
        links = _contract_edges(_small_star(_large_star(links)))
    return links.distinct()


def with_component(
    tickers: DataFrame, links: DataFrame, label: str, size: str
) -> DataFrame:
    """Add columns for each component's minimum ticker (``label``) and row count (``size``)."""
    roots = connected_components(links).toDF("ticker", label)
    labelled = tickers.join(roots, "ticker", "left").withColumn(
        label, coalesce(label, "ticker")
    )
    return with_group_aggregate(
        labelled, [label], size, F.sum, lit(1), spread_by="ticker"
    )
