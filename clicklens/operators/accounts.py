"""Shop accounts that belong together because they used the same client addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.components import connected_components
from clicklens.operators.skew import HEAVY, join_per_key


def linked_accounts(events: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """``user_id, group_id, members`` for every user of ``events`` (``user_id, ip_num``).

    Users of one address are linked, and so are users that a chain of such links
    joins. A group is named by its smallest user id. Users are linked to the smallest
    one of each address, never to all others, so an address that many share costs one
    link for each of them.
    """
    used = events.select("user_id", "ip_num").distinct()
    shared = (
        used.where("ip_num is not null")
        .groupBy("ip_num")
        .agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("users"))
        .where("users > 1")
    )
    links = join_per_key(used, shared, "ip_num", "users", heavy)
    groups = connected_components(links.select(F.col("user_id").alias("a"), F.col("first").alias("b")), heavy)
    users = (
        used.select("user_id").distinct()
        .join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("group_id"))
    )
    members = users.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return join_per_key(users, members, "group_id", "members", heavy).select("user_id", "group_id", "members")
