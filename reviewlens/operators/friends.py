"""The network of friends lists: whom users reach, and who draws the most attention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .joins import skew_join


def members(users: DataFrame) -> DataFrame:
    return users.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def friend_links(users: DataFrame) -> DataFrame:
    """Distinct (user_id, friend) pairs of all rows of a user, without NULL and the user's own id."""
    return (users.where(F.col("user_id").isNotNull())
            .select("user_id", F.explode("friends").alias("friend"))
            .where(F.col("friend") != F.col("user_id")).distinct())


def user_friend_reach(users: DataFrame, review: DataFrame) -> DataFrame:
    """How many friends every user lists, and how many of those wrote a review.

    A friend that most users list would send all their rows to one task, so
    the join with the reviewers splits popular friends.
    """
    reviewers = (review.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("friend")).distinct()
                 .withColumn("reviewed", F.lit(1)))
    reach = (skew_join(friend_links(users), reviewers, "friend", how="left")
             .groupBy("user_id").agg(F.count("friend").alias("friends"), F.count("reviewed").alias("reviewers_reached")))
    return members(users).join(reach, "user_id", "left").na.fill(0, ["friends", "reviewers_reached"])


def user_influence(users: DataFrame, damping: float = 0.85, tolerance: float = 2e-4, rounds_per_check: int = 5) -> DataFrame:
    """Influence of every user: the attention that flows to them through friends lists.

    Each member hands ``damping`` of its influence on, in equal parts to the members
    it lists; one that lists nobody hands it to all members alike. The rest of everyone's
    influence is the same. Influence averages 1.

    What members without links hand on reaches all alike. It only scales the
    result, so the rounds leave it out and the end result is scaled to an average
    of 1. Each round adds the parts up per listed member, with partial sums
    before the shuffle. Members are numbered first, so that the rounds move and sort
    numbers and not ids. Rounds run until no member's influence can still move
    by more than about ``tolerance`` of itself; the state is
    checkpointed every ``rounds_per_check`` rounds.

    Rounds alone approach the common scale of all influences slowly. So each check also
    scales the state to the total that the equations ask for.
    """
    everyone = members(users).withColumn("member", F.monotonically_increasing_id()).transform(checkpointed)
    known = everyone.select(F.col("user_id").alias("friend"), F.col("member").alias("listed"))
    links = (skew_join(friend_links(users), known, "friend").join(everyone, "user_id")
             .select("member", "listed").transform(checkpointed))
    listed_by = links.groupBy(F.col("listed").alias("member")).agg(F.count("*").alias("listed_by"))
    nodes = links.groupBy("member").agg(F.collect_list("listed").alias("friends")).transform(checkpointed)
    state = everyone.select("member", F.lit(1.0).alias("influence"), F.lit(0.0).alias("before"))
    moved = float("inf")
    # Changes shrink by ``damping`` a round, so all later ones together are at most damping / (1 - damping) times the last.
    while moved * damping / (1 - damping) > tolerance:
        for _ in range(rounds_per_check):
            own = state.select("member", F.lit(0.0).alias("part"), F.col("influence").alias("before"))
            handed_on = (nodes.join(state, "member")
                         .select(F.explode("friends").alias("member"), (F.col("influence") / F.size("friends")).alias("part"), F.lit(0.0).alias("before")))
            state = (own.unionByName(handed_on).groupBy("member")
                     .agg((1 - damping + damping * F.sum("part")).alias("influence"), F.sum("before").alias("before")))
        state = state.transform(checkpointed)
        n, now, before = state.agg(F.count("*"), F.sum("influence"), F.sum("before")).first()
        if not n:
            break
        # With ``before`` times ``scale``, the last round would have left the total as it was.
        scale = (1 - damping) * n / (before - now + (1 - damping) * n)
        state = state.select("member", ((1 - damping) * (1 - scale) + scale * F.col("influence")).alias("influence"), (scale * F.col("before")).alias("before"))
        moved = state.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0] or 0.0
    average = F.broadcast(state.agg(F.avg("influence").alias("average")))
    return (everyone.join(state, "member").join(listed_by, "member", "left").crossJoin(average)
            .select("user_id", F.coalesce("listed_by", F.lit(0)).alias("listed_by"), (F.col("influence") / F.col("average")).alias("influence")))
