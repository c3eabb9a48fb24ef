"""Graph jobs: the category tree and linked user identities.

All three algorithms are iterative DataFrame joins whose number of rounds grows
with the logarithm of the chain length (pointer doubling) or with the number of
label-propagation steps, never with the number of rows.  Each round's state is
checkpointed to the session's shared checkpoint folder, which cuts the lineage
so a lost executor only recomputes the current round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir


def _rounds(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 2)))) + 1


def resolve_roots(categories: DataFrame) -> DataFrame:
    """``category_id, root_id, depth, status`` by following parent links.

    status is ``ok`` (a category with NULL parent was reached; root_id is it and
    depth the number of steps), ``dangling`` (a parent id names no category) or
    ``cycle`` (the walk revisits a category, a self-loop included).  Pointer
    doubling: each round every unresolved category jumps to its pointer's
    pointer, so a chain of length L resolves in about log2(L) rounds.
    """
    ensure_checkpoint_dir(categories.sparkSession)
    cats = categories.select("category_id", F.col("parent_category_id").alias("_p")).dropDuplicates(["category_id"])
    known = cats.select(F.col("category_id").alias("_p"), F.lit(True).alias("_exists"))
    state = (cats.join(known, "_p", "left")
             .select("category_id",
                     F.when(F.col("_p").isNull(), F.lit("ok"))
                      .when(F.col("_exists").isNull(), F.lit("dangling"))
                      .when(F.col("_p") == F.col("category_id"), F.lit("cycle")).alias("status"),
                     F.when(F.col("_p").isNull(), F.col("category_id")).alias("root_id"),
                     F.when(F.col("_p").isNull(), F.lit(0)).alias("depth"),
                     F.col("_p").alias("cur"),
                     F.lit(1).alias("steps"))
             .checkpoint())
    n = state.count()
    for _ in range(_rounds(n)):
        if state.filter(F.col("status").isNull()).limit(1).count() == 0:
            break
        nxt = state.select(F.col("category_id").alias("cur"), F.col("status").alias("_s"),
                           F.col("root_id").alias("_root"), F.col("depth").alias("_depth"),
                           F.col("cur").alias("_cur"), F.col("steps").alias("_steps"))
        open_rows = state.filter(F.col("status").isNull()).join(nxt, "cur", "left")
        advanced = open_rows.select(
            "category_id",
            F.col("_s").alias("status"),
            F.when(F.col("_s") == "ok", F.col("_root")).alias("root_id"),
            F.when(F.col("_s") == "ok", F.col("steps") + F.col("_depth")).alias("depth"),
            F.when(F.col("_s").isNull(), F.col("_cur")).otherwise(F.col("cur")).alias("cur"),
            F.when(F.col("_s").isNull(), F.col("steps") + F.col("_steps")).otherwise(F.col("steps")).alias("steps"))
        state = state.filter(F.col("status").isNotNull()).unionByName(advanced).checkpoint()
    return state.select("category_id",
                        F.col("root_id").cast("int"),
                        F.col("depth").cast("int"),
                        F.coalesce("status", F.lit("cycle")).alias("status"))


def ancestor_pairs(categories: DataFrame) -> DataFrame:
    """``category_id, ancestor_id``: each category with itself and every category
    reached by following parent links until a NULL parent, a missing id or a
    category already reached.  Path doubling: after round k each category holds
    the categories within 2^k steps and a pointer 2^k steps up.
    """
    ensure_checkpoint_dir(categories.sparkSession)
    cats = categories.select("category_id", F.col("parent_category_id").alias("_p")).dropDuplicates(["category_id"])
    known = cats.select(F.col("category_id").alias("_p"))
    jump = (cats.join(known, "_p", "left_semi").select("category_id", F.col("_p").alias("jump"))
            .unionByName(cats.join(known, "_p", "left_anti").select("category_id", F.lit(None).cast("int")
                                                                    .alias("jump")))
            .checkpoint())
    reach = cats.select("category_id", F.col("category_id").alias("ancestor_id")).checkpoint()
    size = reach.count()
    for _ in range(_rounds(size)):
        via = (jump.filter(F.col("jump").isNotNull())
               .join(reach.select(F.col("category_id").alias("jump"), F.col("ancestor_id")), "jump")
               .select("category_id", "ancestor_id"))
        reach = reach.unionByName(via).dropDuplicates().checkpoint()
        grown = reach.count()
        # If a round adds nothing, the node 2^k steps up was already reached
        # (the walk ended or entered a cycle), so every set is complete.
        if grown == size:
            break
        size = grown
        jump = (jump.join(jump.select(F.col("category_id").alias("jump"), F.col("jump").alias("_next")), "jump", "left")
                .select("category_id", F.col("_next").alias("jump")).checkpoint())
    return reach


def linked_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``: the smallest node it can reach.

    Alternating stars: every node passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones, until each component is a star around
    its smallest node. Paths shrink by a constant factor a round whatever the
    order of the ids, and the number of edges never grows. Nodes linked only to
    themselves and null ends are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def canonical(df: DataFrame) -> DataFrame:
        return (df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .dropDuplicates())

    def smallest(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))

    def shape(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = canonical(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))).checkpoint()
    before = shape(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = canonical(both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"),
                                                                               F.col("m").alias("b"))).checkpoint()
        down = larger.join(smallest(larger), "a")
        links = canonical(down.select(F.col("b").alias("a"), F.col("m").alias("b"))
                          .unionByName(down.select("a", F.col("m").alias("b")))).checkpoint()
        after = shape(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).dropDuplicates()))


def connected_components(memberships: DataFrame, node: str = "user_id", key: str = "key") -> DataFrame:
    """``node, component``: nodes linked through shared keys, labelled by their smallest node.

    ``memberships`` lists (node, key) pairs; two nodes are linked when they
    share a key, directly or through a chain. Each node is linked to the
    smallest node of each of its keys, which connects the same nodes as all
    pairs of a key would with one edge a membership.
    """
    m = memberships.select(F.col(node).alias("_node"), F.col(key).alias("_key")).dropDuplicates()
    hubs = m.groupBy("_key").agg(F.min("_node").alias("_hub"))
    found = linked_components(m.join(hubs, "_key"), "_node", "_hub").withColumnRenamed("node", "_node")
    return (m.select("_node").distinct().join(found, "_node", "left")
            .select(F.col("_node").alias(node), F.coalesce("component", "_node").alias("component")))
