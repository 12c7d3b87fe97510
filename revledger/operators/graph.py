"""Iterative graph operators as DataFrame joins.

Each round is a join and an aggregation; rounds run until a count shows no
progress. Between rounds the state is checkpointed to the shared checkpoint
folder, which cuts the growing lineage and survives the loss of an executor.
Joins keyed on a popular node (a root shop, an enterprise contract) rely on
adaptive execution to split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.sources.storage import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably; it is cached first so it is computed once."""
    shared_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def resolve_chains(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow ``parent`` links from every node to its root by pointer jumping.

    ``nodes`` has columns ``id`` and ``parent`` (NULL for a root). Returns
    ``id, root, depth, broken``: a chain is broken when it reaches an id
    without a row or never ends (a loop); then ``root`` and ``depth`` are NULL.

    Every round each open node jumps to its pointer's pointer, doubling the
    distance covered, so a chain of length ``d`` resolves in about ``log2 d``
    rounds. A round that resolves nothing means every open node is caught in
    a loop.
    """
    ids = nodes.select(F.col("id").alias("_known"))
    state = nodes.join(ids, nodes["parent"] == ids["_known"], "left").select(
        "id",
        F.when(F.col("parent").isNull(), F.col("id"))
        .when(F.col("_known").isNull() | (F.col("parent") == F.col("id")), F.lit(None))
        .otherwise(F.col("parent"))
        .alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.when(F.col("parent").isNull(), "root")
        .when(F.col("_known").isNull() | (F.col("parent") == F.col("id")), "broken")
        .otherwise("open")
        .alias("status"),
    )
    state = materialize(state)
    open_count = state.where(F.col("status") == "open").count()
    for _ in range(max_rounds):
        if open_count == 0:
            break
        target = state.select(
            F.col("id").alias("_t"),
            F.col("ptr").alias("_tptr"),
            F.col("dist").alias("_tdist"),
            F.col("status").alias("_tstatus"),
        )
        stepped = state.join(
            target, (state["status"] == "open") & (state["ptr"] == target["_t"]), "left"
        )
        is_open = F.col("status") == "open"
        state = materialize(
            stepped.select(
                "id",
                F.when(is_open & (F.col("_tstatus") == "broken"), F.lit(None))
                .when(is_open, F.col("_tptr"))
                .otherwise(F.col("ptr"))
                .alias("ptr"),
                F.when(is_open & (F.col("_tstatus") != "broken"), F.col("dist") + F.col("_tdist"))
                .otherwise(F.col("dist"))
                .alias("dist"),
                F.when(is_open, F.col("_tstatus")).otherwise(F.col("status")).alias("status"),
            )
        )
        still_open = state.where(F.col("status") == "open").count()
        if still_open == open_count:
            break
        open_count = still_open
    else:
        if open_count:
            raise RuntimeError(f"parent chains still open after {max_rounds} rounds")
    broken = F.col("status") != "root"
    return state.select(
        "id",
        F.when(~broken, F.col("ptr")).alias("root"),
        F.when(~broken, F.col("dist")).cast("int").alias("depth"),
        broken.alias("broken"),
    )


def ancestor_pairs(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(id, ancestor)`` for every node reachable by following ``parent`` links.

    A node is never its own ancestor; in a loop the other members are. Each
    round extends the newest pairs by one parent step and keeps the pairs not
    seen before, so the work is the size of the closure (nodes x depth). The
    rounds run until no new pair appears (the closure is finite, so they
    end); ``max_rounds`` only bounds them, raising rather than returning a
    partial closure.
    """
    known = nodes.where(F.col("parent").isNotNull()).select(
        F.col("id").alias("_a"), F.col("parent").alias("_p")
    )
    ids = nodes.select(F.col("id").alias("_i"))
    links = known.join(ids, known["_p"] == ids["_i"], "left_semi")
    frontier = materialize(
        links.where(F.col("_a") != F.col("_p")).select(
            F.col("_a").alias("id"), F.col("_p").alias("ancestor")
        )
    )
    closure = frontier
    rounds = 0
    while not frontier.isEmpty():
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"ancestor closure still growing after {max_rounds} rounds")
        rounds += 1
        step = (
            frontier.join(links, frontier["ancestor"] == links["_a"])
            .select("id", F.col("_p").alias("ancestor"))
            .where(F.col("id") != F.col("ancestor"))
            .distinct()
        )
        frontier = materialize(step.join(closure, ["id", "ancestor"], "left_anti"))
        closure = materialize(closure.unionByName(frontier))
    return closure


def _symmetric(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 128) -> DataFrame:
    """Components of a bipartite graph given as ``(left, right)`` edges.

    Returns ``left, component`` where the component is the smallest ``left``
    id it contains. Each right node first links its left nodes to their
    smallest one (a star, never all pairs), giving a graph over left nodes.
    Then the large-star and small-star steps alternate until the edge set
    stops changing; the graph ends as one star per component around its
    smallest node, after O(log^2 n) rounds. Every step is a join or a min
    aggregation (combined map-side), so a node with many neighbours is never
    gathered in one row. ``edges`` is read several times; pass a materialized
    frame when it is expensive to compute.
    """
    links = edges.select("left", "right").distinct()
    anchors = links.groupBy("right").agg(F.min("left").alias("_anchor"))
    graph = materialize(
        _symmetric(links.join(anchors, "right").select(F.col("left").alias("u"), F.col("_anchor").alias("v")))
    )
    for _ in range(max_rounds):
        # Large star: link every larger neighbour of u to the smallest node around u.
        around = graph.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = _symmetric(
            graph.where(F.col("v") > F.col("u"))
            .join(around, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        # Small star: link u and its smaller neighbours to the smallest of them.
        smaller = large.where(F.col("v") <= F.col("u"))
        low = smaller.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        small = _symmetric(
            smaller.join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.select("u", F.col("m").alias("v")))
        )
        small = materialize(small)
        differ = (
            small.withColumn("_new", F.lit(True))
            .join(graph.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer")
            .where(F.col("_new").isNull() | F.col("_old").isNull())
        )
        unchanged = differ.isEmpty()
        graph = small
        if unchanged:
            break
    else:
        raise RuntimeError(f"components still changing after {max_rounds} rounds")
    centre = graph.groupBy("u").agg(F.min("v").alias("_m"))
    nodes = links.select("left").distinct()
    return nodes.join(centre, nodes["left"] == centre["u"], "left").select(
        "left", F.least(F.col("left"), F.coalesce(F.col("_m"), F.col("left"))).alias("component")
    )
