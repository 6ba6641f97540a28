"""Items that users don't have yet, ranked by a factorisation of who uses what."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.numbering import with_ids


def fit_tastes(uses: DataFrame, rank: int = 16, penalty: float = 0.1, confidence: float = 10.0, rounds: int = 10, seed: int = 11) -> ALSModel:
    """Factors of users and items from ``uses`` (user int, item int, strength), in which absence is weak evidence of dislike."""
    als = ALS(rank=rank, regParam=penalty, alpha=confidence, maxIter=rounds, implicitPrefs=True, seed=seed, userCol="user", itemCol="item", ratingCol="strength")
    return als.fit(uses)


def best_unseen(model: ALSModel, uses: DataFrame, n: int) -> DataFrame:
    """(user, item, score, rank): each user's ``n`` best items that ``uses`` doesn't have for them; fewer if fewer are left.

    A user with m items needs the n + m best ones at most, so users are asked
    for in classes by m, each within a factor of four.  What is kept of the
    scores then grows with ``uses`` and not with users times items.
    """
    sizes = uses.groupBy("user").agg(F.ceil(F.length(F.bin(F.count("*"))) / 2).alias("quarters")).checkpoint()
    best = None
    for (quarters,) in sizes.select("quarters").distinct().collect():
        found = model.recommendForUserSubset(sizes.where(F.col("quarters") == quarters), n + 4**quarters)
        best = best.union(found) if best else found
    unseen = best.select("user", F.inline("recommendations")).withColumnRenamed("rating", "score").join(uses, ["user", "item"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return unseen.withColumn("rank", place).where(F.col("rank") <= n)


def recommend_unseen(uses: DataFrame, user: str, item: str, strength: str, n: int = 10, factors: int = 16) -> DataFrame:
    """(``user``, rank, ``item``, score): ``n`` items for every user that they don't have in ``uses``, best first.

    ``uses`` has each pair of user and item once.  ``factors`` is how many
    traits describe a user; it should be far below the number of items.  Rows without a user or item
    are left out; without any row there is nothing to recommend.
    """
    uses = uses.where(F.col(user).isNotNull() & F.col(item).isNotNull())
    users, items = with_ids(uses, user, "_user"), with_ids(uses, item, "_item")
    known = uses.join(users, user).join(items, item).select(F.col("_user").alias("user"), F.col("_item").alias("item"), F.col(strength).cast("float").alias("strength")).checkpoint()
    if known.isEmpty():
        return uses.select(user, F.lit(0).alias("rank"), item, F.lit(0.0).cast("float").alias("score")).limit(0)
    best = best_unseen(fit_tastes(known, factors), known, n).select(F.col("user").alias("_user"), F.col("item").alias("_item"), "rank", "score")
    return best.join(users, "_user").join(items, "_item").select(user, "rank", item, "score")
