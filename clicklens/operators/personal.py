"""Products for each buyer from a trained factor model, and a test of recommendations by time.

The model learns one short vector for each buyer and each product from what was bought
and viewed; their product says how well the two fit. It is stored as a folder that holds
all that lists need: the vectors, the names behind their numbers, and who bought what.
"""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.operators.activity import is_buy, user_product_stats
from clicklens.operators.recommend import recommend
from clicklens.workspace import checkpoint_root, materialize


def _numbered(values: DataFrame, name: str, path: str) -> DataFrame:
    """The distinct ``values`` with gapless ``number``s from 0, stored at ``path``.

    Each partition counts on from the rows of those before it, so no task sees all values.
    """
    placed = materialize(
        values.select(name).distinct().withColumn("place", F.monotonically_increasing_id()), f"{path}_places"
    ).withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first")).select(
        "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")
    )
    number = (F.col("place") + F.col("shift")).cast("int").alias("number")
    return materialize(placed.join(parts, "part").select(name, number), path)


def train(
    events: DataFrame, model_dir: str, *, rank: int = 8, penalty: float = 1.0, buy_weight: float = 4.0
) -> None:
    """Train on ``events`` (``user_id, product, action``) and store the model at ``model_dir``.

    Users without a purchase and products that nobody bought take no part. A purchase
    counts as ``buy_weight`` views. A high ``penalty`` keeps the lists of users with few
    events close to what sells best.
    """
    checkpoint_root(events.sparkSession)
    stats = materialize(user_product_stats(events), os.path.join(model_dir, "stats"))
    bought = stats.where("buys > 0")
    users = _numbered(bought, "user_id", os.path.join(model_dir, "users")).withColumnRenamed("number", "user")
    products = _numbered(bought, "product", os.path.join(model_dir, "products")).withColumnRenamed("number", "item")
    ratings = materialize(
        stats.join(users, "user_id").join(products, "product").select(
            "user", "item", (F.col("buys") * buy_weight + F.col("views")).alias("weight"),
            (F.col("buys") > 0).alias("bought"),
        ),
        os.path.join(model_dir, "ratings"),
    )
    if ratings.isEmpty():
        return
    model = ALS(
        rank=rank, regParam=penalty, implicitPrefs=True, seed=1,
        userCol="user", itemCol="item", ratingCol="weight",
    ).fit(ratings)
    model.save(os.path.join(model_dir, "factors"))


def top_products(spark: SparkSession, model_dir: str, k: int = 10) -> DataFrame:
    """``user_id, rank, product``: each buyer's ``k`` best products that they have not bought.

    Everything comes from the stored model; nothing is trained. A user with ``n``
    purchased products needs the best ``k + n`` at most, so users are served in tiers of
    a doubling number of purchases: light buyers don't pay for heavy ones.
    """
    owned = spark.read.parquet(os.path.join(model_dir, "ratings")).where("bought").select("user", "item")
    counts = owned.groupBy("user").agg(F.ceil(F.log2(F.count(F.lit(1)))).alias("tier"))
    tiers = sorted(row.tier for row in counts.select("tier").distinct().collect())
    if not tiers:
        return spark.createDataFrame([], "user_id string, rank int, product string")
    model = ALSModel.load(os.path.join(model_dir, "factors"))
    lists = None
    for tier in tiers:
        users = counts.where(F.col("tier") == tier).select("user")
        part = model.recommendForUserSubset(users, k + 2**tier)
        lists = part if lists is None else lists.unionByName(part)
    best = Window.partitionBy("user").orderBy("place")
    names = spark.read.parquet(os.path.join(model_dir, "users")).withColumnRenamed("number", "user")
    products = spark.read.parquet(os.path.join(model_dir, "products")).withColumnRenamed("number", "item")
    return (
        lists.select("user", F.posexplode("recommendations").alias("place", "found"))
        .select("user", "place", "found.item")
        .join(owned, ["user", "item"], "left_anti")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(names, "user")
        .join(products, "item")
        .select("user_id", "rank", "product")
    )


def backtest(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """``user_id, product, later_buys, bought``: recommendations as of ``cutoff_ms``, and what came of them.

    ``events`` has ``user_id, product, action, ts_ms``. Only those before the cutoff are
    recommended from. ``later_buys`` counts all purchases of the user since, ``bought``
    says whether one was of the recommended product.
    """
    checkpoint_root(events.sparkSession)
    past = user_product_stats(events.where(F.col("ts_ms") < cutoff_ms)).checkpoint(eager=True)
    picks = recommend(past).select("user_id", "product")
    later = (
        events.where((F.col("ts_ms") >= cutoff_ms) & is_buy())
        .groupBy("user_id", F.col("product").alias("later"))
        .agg(F.count(F.lit(1)).alias("buys"))
    )
    return (
        picks.join(later, "user_id", "left")
        .groupBy("user_id", "product")
        .agg(
            F.coalesce(F.sum("buys"), F.lit(0)).alias("later_buys"),
            F.coalesce(F.bool_or(F.col("later") == F.col("product")), F.lit(False)).alias("bought"),
        )
    )


def hit_rate() -> Column:
    """Share of backtested users who bought the product among those who bought anything later."""
    return F.avg(F.when(F.col("later_buys") > 0, F.col("bought").cast("double")))
