"""Algorithms on the co-occurrence graph, where an edge connects members that share a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tillhouse.operators.cooccurrence import Memberships
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.runtime import checkpoint, checkpoint_with_metrics, run_concurrently

_MAX_SOLVER_STEPS = 200

# Groups up to this size are expanded into edges. Larger ones propagate scores via a group total.
_MAX_EXPANDED_GROUP_SIZE = 16


def connected_components(memberships: Memberships) -> DataFrame:
    """Label each `member` with its `component`, the smallest member reachable from it.

    Each group only contributes edges from its members to its smallest member.
    """
    connected_rows = memberships.rows.filter("size > 1")
    min_members = connected_rows.groupBy("group").agg(F.min("member").alias("low"))
    edges = lookup(connected_rows, min_members, ["group"], "inner").selectExpr(
        "member AS high", "low"
    )
    stars = contract_to_stars(edges).toDF("member", "root")
    roots = memberships.per_member(memberships.members, stars, "left")
    return roots.select("member", coalesce("root", "member").alias("component"))


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract (`high`, `low`) edges until each vertex points to the smallest in its component.

    Uses the large-star and small-star steps of Kiveris et al. (2014). The number of iterations is
    logarithmic in the length of the longest path.
    """
    while True:
        edges, metrics = checkpoint_with_metrics(
            edges.filter("high > low").distinct(), n=count("*")
        )
        if _is_star_forest(edges):
            return edges
        edges = _flatten(edges, metrics["n"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every member with an edge to a smaller member has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (member, outgoing)")
    degrees = endpoints.groupBy("member").agg(
        count("*").alias("n"), F.max("outgoing").alias("out")
    )
    return degrees.filter("out = 1 AND n > 1").isEmpty()


def _flatten(edges: DataFrame, n_edges: int) -> DataFrame:
    def get_min_neighbors(edge_df: DataFrame, key: str) -> DataFrame:
        return broadcast_if_small(
            edge_df.groupBy("high").min("low").toDF(key, "lowest"), n_edges
        )

    shortcut_edges = lookup(edges, get_min_neighbors(edges, "low"), ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )
    return lookup(
        shortcut_edges, get_min_neighbors(shortcut_edges, "high"), ["high"], "inner"
    ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def page_rank(
    memberships: Memberships, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `member`, weighting edges by shared group count.

    With x = score / weight the linear system is symmetric positive definite, so the conjugate
    gradient method solves it in under half the passes of power iteration. The variant of
    Chronopoulos and Gear (1989) needs one pass over the graph per iteration. It stops when no
    residual exceeds `tolerance` times the teleport term, which bounds every score's relative error
    by `tolerance`.
    """
    members = memberships.members
    if memberships.n_alone == memberships.n_members:
        return members.select(
            "member", lit(1 / max(memberships.n_members, 1)).alias("score")
        )
    teleport = (1 - damping) / (memberships.n_members - damping * memberships.n_alone)
    initial_x = (1 - memberships.n_alone * teleport) / memberships.total_weight
    weight = col("weight")
    residual = col("residual")
    state = members.filter(weight > 0).selectExpr(
        "member",
        "weight",
        f"{initial_x!r}D AS x",
        f"{teleport!r}D - {(1 - damping) * initial_x!r}D * weight AS residual",
        "0D AS direction",
        "0D AS effect",
    )
    metric_exprs = {
        "norm": F.sum(residual * residual / weight),
        "curvature": F.sum(col("response") * residual / weight),
        "worst": F.max(F.abs(residual)),
        "mass": F.sum(col("x") * weight),
    }
    graph = _WeightedGraph(memberships)
    previous_norm = alpha = float("inf")
    for _ in range(_MAX_SOLVER_STEPS):
        state, metrics = checkpoint_with_metrics(
            _with_response(graph, state, damping), **metric_exprs
        )
        if metrics["worst"] <= tolerance * teleport:
            break
        beta = metrics["norm"] / previous_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / alpha
        )
        previous_norm = metrics["norm"]
        direction = expr(f"residual / weight + {beta!r}D * direction")
        direction_matvec = expr(f"response + {beta!r}D * effect")
        state = state.withColumns(
            {
                "direction": direction,
                "effect": direction_matvec,
                "x": col("x") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        ).drop("response")
    else:
        raise ArithmeticError(
            f"PageRank did not converge in {_MAX_SOLVER_STEPS} steps."
        )
    scale = (1 - memberships.n_alone * teleport) / metrics["mass"]
    return state.select("member", (col("x") * weight * scale).alias("score")).union(
        members.filter(weight == 0).select("member", lit(teleport))
    )


class _WeightedGraph:
    """A graph checkpointed as weighted edges for small groups and membership rows for the rest."""

    def __init__(self, memberships: Memberships):
        self._memberships = memberships
        large_groups = memberships.rows.filter(col("size") > _MAX_EXPANDED_GROUP_SIZE)
        self._edges, (self._crowds, metrics) = run_concurrently(
            large_groups.sparkSession,
            [
                lambda: checkpoint(
                    memberships.small_group_edges(_MAX_EXPANDED_GROUP_SIZE)
                ),
                lambda: checkpoint_with_metrics(
                    large_groups.drop("size"), n=count("*")
                ),
            ],
        )
        self._most_crowds = metrics["n"] // _MAX_EXPANDED_GROUP_SIZE

    def inflows(self, probes: DataFrame) -> DataFrame:
        """Return `inflow` rows that sum, per `member`, to its neighbors' edge-weighted `probe`."""
        edge_probes = self._memberships.per_member(self._edges, probes)
        inflows = edge_probes.selectExpr(
            "partner AS member", "shared * probe AS inflow"
        )
        if not self._most_crowds:
            return inflows
        large_groups = self._memberships.per_member(self._crowds, probes)
        totals = large_groups.groupBy("group").agg(F.sum("probe").alias("total"))
        large_groups = lookup(
            large_groups,
            broadcast_if_small(totals, self._most_crowds),
            ["group"],
            "inner",
        )
        return inflows.union(large_groups.selectExpr("member", "total - probe"))


def _with_response(
    graph: _WeightedGraph, state: DataFrame, damping: float
) -> DataFrame:
    """Add `response`: the system matrix times the preconditioned residual (residual / weight)."""
    inflows = graph.inflows(state.selectExpr("member", "residual / weight AS probe"))
    value_columns = [name for name in state.columns if name != "member"]
    return (
        state.unionByName(inflows, allowMissingColumns=True)
        .groupBy("member")
        .sum(*value_columns, "inflow")
        .toDF("member", *value_columns, "inflow")
        .selectExpr(*state.columns, f"residual - {damping!r}D * inflow AS response")
    )
