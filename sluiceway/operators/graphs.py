"""Iterative graph algorithms. Each iteration is materialized in the shared folder."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sluiceway.concurrency import cached
from sluiceway.folders import materialize
from sluiceway.operators.keyed import lookup_join
from sluiceway.session import estimate_shuffle_partitions

EDGES_PER_SHARD = 100_000
_PLAIN_LEVELS = 2

# A node's score is the sum of its incoming contributions plus a base score common to all nodes.
_SCORE = "(base + coalesce(received, 0))"


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (minimum node ID) and the component's ``size``.

    ``edges`` (a, b) are undirected. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each node is labelled with its minimum-hash neighbour, and nodes sharing a label are merged.
    Each iteration shrinks the graph by a constant factor, regardless of its diameter. The first
    levels use the minimum node ID instead, which collapses stars and cliques immediately.
    """
    label_mappings = []
    for level in count():
        edges = materialize(edges, "edges")
        if edges.isEmpty():
            break
        mapping = _label_by_min_neighbour(edges, level)
        label_mappings.append(mapping)
        contracted = _relabel_column(
            _relabel_column(edges, "a", mapping), "b", mapping
        ).filter("a != b")
        edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()

    labelled = nodes.selectExpr("node", "node AS label")
    if label_mappings:
        # Compose the mappings smallest first, so each join scales with that level's graph size.
        final_mapping = label_mappings.pop()
        for mapping in reversed(label_mappings):
            final_mapping = _relabel_column(mapping, "label", final_mapping)
        labelled = materialize(
            _relabel_column(labelled, "label", final_mapping), "components"
        )
    components = labelled.groupBy("label").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return lookup_join(labelled, components, ["label"]).drop("label")


def _label_by_min_neighbour(edges: DataFrame, level: int) -> DataFrame:
    """Map each connected ``node`` to a ``label``: the lowest-ranked of itself and its neighbours."""
    ranks = {
        endpoint: "0" if level < _PLAIN_LEVELS else f"xxhash64({level}, {endpoint})"
        for endpoint in "ab"
    }
    a, b = (
        f"struct({rank} AS rank, {endpoint} AS id)" for endpoint, rank in ranks.items()
    )
    candidates = edges.selectExpr(
        f"least({a}, {b}) AS offer", "explode(array(a, b)) AS node"
    )
    return candidates.groupBy("node").agg(expr("min(offer).id AS label"))


def _relabel_column(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` with its label from ``mapping``, leaving unmapped values unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "label AS _name")
    return lookup_join(rows, lookup, [column], "left").selectExpr(
        f"* EXCEPT ({column}, _name)", f"coalesce(_name, {column}) AS {column}"
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` and ``in_degree``.

    ``edges`` (source, target) are directed. Dangling nodes distribute their score across all nodes.
    Edges are partitioned once, with high-degree sources split into shards, and only scores are
    shuffled afterwards. Scores use a sort-merge join even when small, because a broadcast would
    route them all through the driver on every iteration.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (node, leaving, entering)"
    )
    degrees = materialize(
        endpoints.unionByName(nodes.selectExpr("node", "0 AS leaving", "0 AS entering"))
        .groupBy("node")
        .agg(expr("sum(leaving) AS out_degree"), expr("sum(entering) AS in_degree"))
        .selectExpr(
            "*", f"int(greatest(ceil(out_degree / {edges_per_shard}), 1)) AS shards"
        ),
        "degrees",
    )
    node_count = max(degrees.count(), 1)
    links = lookup_join(
        edges.selectExpr("source AS node", "target"), degrees, ["node"]
    ).selectExpr(
        "node", "int(pmod(xxhash64(target), shards)) AS shard", "target", "out_degree"
    )
    sharded_nodes = degrees.filter("shards > 1").selectExpr(
        "node", "0D AS flow", "shards"
    )

    base_score = lit(1 / node_count)
    received = degrees.limit(0).selectExpr("node", "0 AS shard", "0D AS received")
    join_keys = ["node", "shard"]
    links = links.repartition(
        estimate_shuffle_partitions(edges), *join_keys
    ).sortWithinPartitions(*join_keys)
    with cached(links):
        for _ in range(iterations):
            scored = links.join(received.hint("merge"), join_keys, "left").withColumn(
                "base", base_score
            )
            contributions = scored.selectExpr(
                "target AS node",
                f"{damping}D * {_SCORE} / out_degree AS flow",
                "1 AS shards",
            )
            received = materialize(
                contributions.union(sharded_nodes)
                .groupBy("node")
                .agg(expr("sum(flow) AS received"), expr("max(shards) AS shards"))
                .selectExpr(
                    "node", "explode(sequence(0, shards - 1)) AS shard", "received"
                ),
                "received-scores",
            )
            node_totals = received.filter("shard = 0")
            base_score = node_totals.selectExpr(
                f"(1 - coalesce(sum(received), 0)) / {node_count}"
            ).scalar()
    result = degrees.join(received.filter("shard = 0").hint("merge"), "node", "left")
    return result.withColumn("base", base_score).selectExpr(
        "node", f"{_SCORE} AS score", "in_degree"
    )
