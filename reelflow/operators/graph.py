"""Graph algorithms on DataFrames: connected components, breadth-first
distances and influence scores.

All work on graphs given as group memberships ``(group, member)``, where
every two members of a group are linked.  None ever lists those pairs:

* components link each group's members to the group's smallest member (a
  star with the same connectivity as the full clique) and run the
  large-star / small-star rounds of Kiveris et al. (2014), which converge in
  O(log² n) rounds with the edge count never growing;
* distances expand a frontier through the memberships (member to group to
  member), one level per round;
* scores flow from members to groups and back, one sum each way per round.

Every round's result is checkpointed to the shared checkpoint folder so the
lineage stays one round deep and a lost executor costs one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config

#: Memberships that a partition is meant to hold while scores are worked out.
PART_MEMBERSHIPS = 100_000


def _normalise(edges: DataFrame) -> DataFrame:
    return (edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                 .filter(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b")))
    m = sym.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    out = sym.filter(F.col("b") > F.col("a")).join(m, "a").select(F.col("b").alias("u"), F.col("m").alias("v"))
    return _normalise(out)


def _small_star(e: DataFrame) -> DataFrame:
    # Each normalised edge (u < v) puts u in the lower neighbourhood of v.
    m = e.groupBy("v").agg(F.min("u").alias("m"))
    spokes = e.join(m, "v").select(F.col("u"), F.col("m").alias("v"))
    centre = m.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalise(spokes.unionByName(centre))


def _same(a: DataFrame, b: DataFrame) -> bool:
    # Both sides are distinct edge sets: equal when neither has an edge the
    # other lacks (one job).
    return a.exceptAll(b).unionByName(b.exceptAll(a)).isEmpty()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node: the smallest node reachable
    from it.  ``nodes`` has ``node``; ``edges`` has ``src, dst``."""
    config.ensure_checkpoint_dir(spark)
    e = _normalise(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))).checkpoint()
    while True:
        nxt = _small_star(_large_star(e)).checkpoint()
        if _same(nxt, e):
            e = nxt
            break
        e = nxt
    # Converged: every component is a star around its smallest node.
    labels = e.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        e.select(F.col("u").alias("node"), F.col("u").alias("component")))
    labels = labels.groupBy("node").agg(F.min("component").alias("component"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))


def bfs_levels(spark: SparkSession, members: DataFrame, source, group: str = "group",
               member: str = "member") -> DataFrame:
    """``(member, degree)`` for every member reachable from ``source``: the
    least number of shared groups on a path (0 for the source)."""
    config.ensure_checkpoint_dir(spark)
    m = members.select(F.col(group).alias("g"), F.col(member).alias("p")).distinct().checkpoint()
    frontier = m.filter(F.col("p") == F.lit(source)).select("p").distinct().checkpoint()
    visited = frontier.withColumn("degree", F.lit(0))
    used_groups = m.limit(0).select("g")
    level = 0
    while not frontier.isEmpty():
        groups = (m.join(frontier, "p", "left_semi").select("g").distinct()
                   .join(used_groups, "g", "left_anti").checkpoint())
        reached = m.join(groups, "g", "left_semi").select("p").distinct()
        new = reached.join(visited.select("p"), "p", "left_anti").checkpoint()
        level += 1
        visited = visited.unionByName(new.withColumn("degree", F.lit(level))).checkpoint()
        used_groups = used_groups.unionByName(groups).checkpoint()
        frontier = new
    return visited.select(F.col("p").alias(member), F.col("degree").cast("int").alias("degree"))


def member_scores(spark: SparkSession, members: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """``member, score`` of every member: the solution of
    ``score = (1 - damping) / N + damping * received``.

    A member hands its score to its groups in equal parts, and a group hands
    what it gets to its members in equal parts.  ``members`` has distinct
    ``group, member`` rows and should be stored.  Scores add up to 1.

    The equation is linear, and symmetric once members are weighted by
    ``1 / groups``, so conjugate gradients solve it.  They start from what the
    scores would be without damping, the share of all memberships, and take 4
    or 5 rounds on credit lists.  What a score still lacks is its ``rest``.  If
    no ``rest`` exceeds ``t / (1 + t)`` of ``(1 - damping) / N``, the solution
    lies between ``1 - t`` and ``1 + t`` times ``score``; with ``t`` as
    ``tolerance``, this is when the rounds end.

    The memberships are kept dealt both by member and by group, so a round
    moves only the parts handed over.
    """
    config.ensure_checkpoint_dir(spark)
    parts = 1 + members.count() // PART_MEMBERSHIPS
    by_member = members.select("member", "group").repartition(parts, "member").persist()
    by_group = members.select("group", "member").repartition(parts, "group").persist()
    try:
        return _solve_scores(by_member, by_group, damping, tolerance)
    finally:
        by_member.unpersist()
        by_group.unpersist()


def _solve_scores(by_member: DataFrame, by_group: DataFrame, damping: float, tolerance: float) -> DataFrame:
    state = by_member.groupBy("member").agg(F.count(F.lit(1)).alias("groups")).checkpoint()
    total = state.agg(F.count(F.lit(1)).alias("members"), F.sum("groups").alias("memberships")).first()
    if not total["members"]:
        return state.select("member", F.lit(0.0).alias("score"))
    sizes = by_group.groupBy("group").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    base = (1 - damping) / total["members"]
    share = F.col("groups") / total["memberships"]
    rest = F.lit(base) - (1 - damping) * share
    state = state.select("member", "groups", share.alias("score"), rest.alias("rest"), rest.alias("way"))
    weighted = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("groups"))
    measure = lambda s: s.agg(F.max(F.abs("rest")).alias("most"), weighted("rest", "rest").alias("square")).first()
    left = measure(state)
    while left["most"] > base * tolerance / (1 + tolerance):
        handed = by_member.join(state.select("member", (F.col("way") / F.col("groups")).alias("part")), "member")
        held = handed.groupBy("group").agg(F.sum("part").alias("held")).join(sizes, "group")
        received = (by_group.join(held.select("group", (F.col("held") / F.col("size")).alias("part")), "group")
                            .groupBy("member").agg(F.sum("part").alias("received")))
        state = state.join(received, "member").withColumn("step", F.col("way") - damping * F.col("received")).checkpoint()
        length = left["square"] / state.agg(weighted("way", "step")).first()[0]
        state = state.select("member", "groups", "way", (F.col("score") + length * F.col("way")).alias("score"),
                             (F.col("rest") - length * F.col("step")).alias("rest"))
        before, left = left, measure(state)
        state = state.withColumn("way", F.col("rest") + left["square"] / before["square"] * F.col("way"))
    return state.select("member", "score")
