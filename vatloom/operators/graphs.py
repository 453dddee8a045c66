"""Graph traversal to any depth, in a number of iterations logarithmic in that depth.

Each iteration is materialized to truncate lineage and limit executor-loss recovery to one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatloom.operators.joins import lookup_join
from vatloom.sources.scratch import materialize, materialize_with_metrics


def find_roots(edges: DataFrame) -> DataFrame:
    """Add each node's `root` and `depth` to `edges` (node, parent; one row per node).

    A root is a parent with no row of its own. Both columns are null for nodes in or leading into a
    cycle. Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes. If
    an iteration resolves no nodes, only cycles remain.
    """
    state, metrics = materialize_with_metrics(
        edges.selectExpr(
            "node", "parent", "parent AS target", "1L AS depth", "false AS settled"
        ),
        unsettled=F.count("*"),
    )
    prev_unresolved = None
    while metrics["unsettled"] not in (0, prev_unresolved):
        prev_unresolved = metrics["unsettled"]
        next_hops = state.selectExpr(
            "node AS target",
            "target AS beyond",
            "depth AS further",
            "settled AS arrives",
        )
        updated = lookup_join(
            state.filter("NOT settled"), next_hops, "target"
        ).selectExpr(
            "node",
            "parent",
            "coalesce(beyond, target) AS target",
            "depth + coalesce(further, 0) AS depth",
            "coalesce(arrives, true) AS settled",
        )
        state, metrics = materialize_with_metrics(
            updated.unionByName(state.filter("settled")),
            unsettled=F.expr("count_if(NOT settled)"),
        )
    return state.selectExpr(
        "node",
        "parent",
        "if(settled, target, NULL) AS root",
        "if(settled, depth, NULL) AS depth",
    )


def ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of `edges` (node, parent) as distinct (node, ancestor) pairs.

    Cycles are allowed. Each iteration extends only the longest paths, doubling their length.
    """
    paths = edges.selectExpr("node", "parent AS ancestor", "1L AS steps")
    length = max_length = 1
    while max_length == length:
        frontier = paths.filter(f"steps = {length}").selectExpr(
            "node", "ancestor AS tip"
        )
        extensions = paths.selectExpr(
            "node AS tip", "ancestor", f"steps + {length} AS steps"
        )
        paths, metrics = materialize_with_metrics(
            paths.unionByName(
                lookup_join(frontier, extensions, "tip", "inner").drop("tip")
            )
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps")),
            longest=F.max("steps"),
        )
        length = 2 * length
        max_length = metrics["longest"]
    return paths.select("node", "ancestor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in `edges` (a, b); `component` is a member node's id.

    Each iteration merges every node into its minimum-rank neighbour. The first ranks nodes by
    value, which collapses a star centred on its smallest node in one step. Later iterations each
    use a new pseudo-random order, which shrinks any graph, including long paths, by a constant
    factor (randomised contraction: Bögeholz, Brand and Todor, 2020). The resulting mappings are
    then composed in reverse order.
    """
    mappings = []
    for iteration in count():
        mapping = materialize(_min_rank_neighbours(edges, iteration))
        mappings.append(mapping)
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mapping), left=F.count("*")
        )
        if not metrics["left"]:
            return materialize(reduce(_compose_component_mappings, reversed(mappings)))


def _min_rank_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_expr(node_col: str) -> str:
        return f"xxhash64({node_col}, {iteration})" if iteration else node_col

    min_endpoint = f"if({rank_expr('a')} < {rank_expr('b')}, a, b)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS first")
        .groupBy("node")
        .agg(F.expr(f"min_by(first, {rank_expr('first')}) AS component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    return (
        edges.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup_join(earlier, later.toDF("component", "final"), "component")
    return joined.selectExpr("node", "coalesce(final, component) AS component")
