"""Iterative graph computations as repeated DataFrame joins.

Each round is a join plus an aggregate over the edge list, so the graph stays
distributed; lineage is cut with ``checkpoint()`` into the session's shared
checkpoint folder so that a lost executor recomputes one round, not all of
them. Loops stop on convergence, checked with one small aggregate per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_roots(parents: DataFrame) -> DataFrame:
    """Depth and root of every node of a forest given (id, parent).

    ``parent`` is null for a root. Pointer jumping doubles the distance each
    round, so a chain of length n needs about log2(n) rounds. Returns
    (id, depth, root_id).
    """
    state = parents.select(
        "id", F.coalesce("parent", "id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("d"))
    state = _cut(state)
    while True:
        hop = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("d").alias("d2"))
        nxt = (state.join(hop, "ptr", "left")
               .select("id", F.coalesce("ptr2", "ptr").alias("ptr"),
                       (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
                       (F.col("ptr2").isNotNull() & (F.col("ptr2") != F.col("ptr")))
                       .alias("moved")))
        nxt = _cut(nxt)
        moved = nxt.where("moved").limit(1).count()
        state = nxt.drop("moved")
        if not moved:
            break
    return state.select("id", F.col("d").cast("int").alias("depth"), F.col("ptr").alias("root_id"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-12, check_every: int = 5) -> DataFrame:
    """PageRank with weighted links and dangling mass spread evenly.

    ``nodes`` has ``id``; ``edges`` has (src, dst, w) with w > 0. Solves
    rank(v) = (1-d)/N + d * (sum_a rank(a) w(a,v)/W(a) + S/N), S being the
    rank held by nodes without out-links, by power iteration until the
    L1 change over ``check_every`` rounds falls below ``tol``, or stops falling
    because only rounding is left. Returns (id, rank).
    """
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_total"))
    links = _cut(edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_total")).alias("p")))
    base = nodes.join(out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out")),
                      "id", "left").select("id", F.col("has_out").isNull().alias("dangling"))
    ranks = _cut(base.withColumn("rank", F.lit(1.0 / n)))
    rounds, last = 0, float("inf")
    prev = ranks
    while True:
        # ``ranks`` is a checkpointed table here, so the dangling-mass scalar
        # subquery and the join both read it without recomputing earlier rounds.
        dangling_mass = ranks.where("dangling").select(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (ranks.join(links, ranks.id == links.src)
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        ranks = _cut(ranks.select("id", "dangling").join(contrib, "id", "left").select(
            "id", "dangling",
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling_mass / F.lit(n)))
            .alias("rank")))
        rounds += 1
        if rounds % check_every:
            continue
        delta = (ranks.join(prev.select("id", F.col("rank").alias("old")), "id")
                 .select(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        prev = ranks
        if delta is None or delta < tol or delta >= last:
            break
        last = delta
    return ranks.select("id", "rank")


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph by alternating star contraction.

    ``vertices`` has ``id``; ``edges`` has (a, b). Each round first links the larger
    neighbours of every vertex to the smallest one it knows, then its smaller
    neighbours, which halves long paths instead of walking along them. It ends when
    every vertex is linked to the smallest id of its component alone. Minima are
    combined before they are shuffled and stored before they are joined, so the many
    links of a hub can be split over tasks. Returns (id, component).
    """
    links = _cut(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                 .where("hi <> lo").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = _cut(links.join(_smallest(links, "lo"), "lo", "left")
                     .select("hi", F.coalesce("least", "lo").alias("lo")).distinct())
        pairs = links.join(_smallest(links, "hi"), "hi").select(F.explode(F.array(
            F.struct(F.col("hi"), F.col("least").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("link"))
        links = _cut(pairs.select("link.*").where("hi <> lo").distinct())
    return (vertices.join(links.withColumnRenamed("hi", "id"), "id", "left")
            .select("id", F.coalesce("lo", "id").alias("component")))


def _smallest(links: DataFrame, name: str) -> DataFrame:
    """The smallest neighbour below each vertex, with the vertex in column ``name``."""
    return _cut(links.groupBy(F.col("hi").alias(name)).agg(F.min("lo").alias("least")))
