"""Products that many users bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.workspace import stored


def bundle_rules(purchased: DataFrame, least_users: int = 3, least_percent: int = 2) -> DataFrame:
    """``others, product, users, confidence, lift``: a row for each product of each bundle.

    ``purchased`` has a row for each ``user_id`` and ``product`` bought. A bundle is a set
    of two or more products that at least ``least_users`` buyers, and ``least_percent`` of
    a hundred, all bought. ``confidence`` is the share of the buyers of ``others`` who
    bought ``product``, too; ``lift`` compares it with the share among all buyers.

    Only products that enough users bought enter the search. Their number is at most
    100 / ``least_percent`` times the products of an average buyer, which bounds the
    list of a user who bought everything.
    """
    purchased = stored(purchased.select("user_id", "product"), "bundles")
    buyers = purchased.select("user_id").distinct().count()
    least = max(least_users, -(-buyers * least_percent // 100))
    common = purchased.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    lists = purchased.join(common, "product").groupBy("user_id").agg(F.collect_list("product").alias("items"))
    lists = stored(lists, "bundles")
    # The search takes a share of all lists and rounds up; half a user less makes it exact.
    share = (least - 0.5) / max(lists.count(), least)
    found = FPGrowth(itemsCol="items", minSupport=share).fit(lists).freqItemsets
    sets = stored(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("users")), "bundles")
    rules = sets.where(F.size("items") > 1).select("items", "users", F.explode("items").alias("product"))
    rules = rules.select(F.array_remove("items", F.col("product")).alias("others"), "product", "users")
    parts = sets.select(F.col("items").alias("others"), F.col("users").alias("others_users"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("users").alias("own_users"))
    confidence = F.col("users") / F.col("others_users")
    return rules.join(parts, "others").join(single, "product").select(
        "others", "product", "users", confidence.alias("confidence"),
        (confidence / (F.col("own_users") / F.lit(buyers))).alias("lift"),
    )
