"""Top-three product recommendations per user from review ratings.

Products are ranked by a damped mean rating, ``(sum + m * C) / (n + m)``
with ``C`` the mean of all ratings and ``m`` a prior weight, so a product
with a single five-star review does not outrank one with hundreds of good
ones. Each user is recommended the three best-ranked products they have not
reviewed, and the recommendation documents are refreshed with that list.

The per-user step never pairs users with products. With the user's
reviewed products at ranks ``e_1 < e_2 < ...``, the ``i``-th free rank is
``i + #{j : e_j - j < i}``: only the user's own reviews are looked at, the
counts are plain aggregations, and the three ranks are then joined to the
ranking. Positions ``j`` are computed in bounded groups (blocks of ranks),
so a user holding a large share of all reviews is spread over many tasks.
Rejected reviews do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.operators.merge import ntz_literal
from marthouse.operators.ordering import running_total
from marthouse.sources.files import read_table

TOP_K = 3
PRIOR_WEIGHT = 5.0


def product_ranking(ratings: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """``product_id, score, rank``: rank 1 is best; ties go to the smaller product id.

    Dense ranks are running row counts in (score descending, product id)
    order, computed without gathering the products in one task. The ranking is
    checkpointed, as it is read twice downstream.
    """
    global_mean = ratings.agg(F.avg("rating")).scalar()
    scored = (ratings.groupBy("product_id")
              .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
              .select("product_id",
                      ((F.col("s") + F.lit(prior_weight) * global_mean) / (F.col("n") + F.lit(prior_weight)))
                      .alias("score"))
              .withColumn("neg_score", -F.col("score")))
    ranked = running_total(scored, "neg_score", tiebreak=["product_id"])
    return ranked.select("product_id", "score", F.col("upto").alias("rank")).checkpoint()


def _positions_among_reviewed(reviewed: DataFrame, block: int) -> DataFrame:
    """``user_id, rank, j``: j is the 1-based position of the rank among the
    user's reviewed ranks.

    Positions are found in two levels so that no group is unbounded: counts
    per (user, block of ``block`` ranks) are prefix-summed per user (a user
    has at most ``#products / block`` blocks), and positions inside a block
    are numbered per (user, block), a group of at most ``block`` rows. A
    user with a huge number of reviews is thus spread over many groups.
    """
    blocked = reviewed.withColumn("blk", F.floor((F.col("rank") - 1) / F.lit(block)))
    per_block = (blocked.groupBy("user_id", "blk").agg(F.count(F.lit(1)).alias("in_blk"))
                 .withColumn("before_blk", F.coalesce(F.sum("in_blk").over(
                     Window.partitionBy("user_id").orderBy("blk")
                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    local = F.row_number().over(Window.partitionBy("user_id", "blk").orderBy("rank"))
    return (blocked.withColumn("j_local", local)
            .join(per_block.select("user_id", "blk", "before_blk"), ["user_id", "blk"])
            .select("user_id", "rank", (F.col("before_blk") + F.col("j_local")).alias("j")))


def _join_ranks(wanted: DataFrame, ranking: DataFrame, head: int) -> DataFrame:
    """Attach product ids to wanted ranks, NULL beyond the last rank. Nearly every wanted
    rank is small (ranks 1..k for most users), so the first ``head`` ranks (a bounded
    table) are broadcast; larger ranks, if any, take a shuffle join."""
    top = F.broadcast(ranking.where(F.col("rank") <= head).select("rank", "product_id"))
    rest = ranking.where(F.col("rank") > head).select("rank", "product_id")
    return (wanted.where(F.col("rank") <= head).join(top, "rank", "left")
            .unionByName(wanted.where(F.col("rank") > head).join(rest, "rank", "left")))


def _ranks_of_reviewed(pairs: DataFrame, ranking: DataFrame, salt: int) -> DataFrame:
    """Attach each reviewed product's rank.

    Reviews pile up on popular products, so the product key is salted: each
    pair takes one of ``salt`` sub-keys and each ranking row is copied to
    all of them, so a hot product is spread over ``salt`` tasks.
    """
    ranks = ranking.select("product_id", "rank")
    salted = pairs.withColumn("_salt", F.pmod(F.xxhash64("user_id"), F.lit(salt)).cast("int"))
    copies = ranks.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    return salted.join(copies, ["product_id", "_salt"]).select("user_id", "rank")


def top_unreviewed(users: DataFrame, ratings: DataFrame, ranking: DataFrame, k: int = TOP_K,
                   block: int = 4096, head: int = 10_000, salt: int = 32) -> DataFrame:
    """``user_id, rank, product_id`` for each user's k best-ranked unreviewed products; the id is NULL where there is none."""
    reviewed = _ranks_of_reviewed(ratings.select("user_id", "product_id").distinct(), ranking, salt)
    positioned = _positions_among_reviewed(reviewed, block).withColumn(
        "free_before", F.col("rank") - F.col("j"))
    shifts = positioned.groupBy("user_id").agg(
        *[F.count_if(F.col("free_before") < i).alias(f"c{i}") for i in range(1, k + 1)])
    wanted = (users.join(shifts, "user_id", "left")
              .select("user_id", F.explode(F.array(*[
                  (F.lit(i) + F.coalesce(F.col(f"c{i}"), F.lit(0))).cast("long") for i in range(1, k + 1)
              ])).alias("rank")))
    return _join_ranks(wanted, ranking, head)


def refresh_recommendations(users: DataFrame, reviews: DataFrame, now=None, k: int = TOP_K) -> DataFrame:
    """Recommendation documents ``user_id, recommended_products, last_updated``.

    A user who has reviewed every ranked product gets an empty list.

    ``last_updated`` is ``now`` or, when not given, the newest review time
    the recommendations were computed from.
    """
    ratings = reviews.where(F.col("moderation_status") != "rejected").select("user_id", "product_id", "rating")
    ranking = product_ranking(ratings)
    picks = top_unreviewed(users, ratings, ranking, k)
    stamp = ntz_literal(now) if now is not None else reviews.agg(F.max("submitted_at")).scalar()
    return (picks.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "product_id"))).alias("picks"))
            .select("user_id", F.array_compact(F.transform("picks", lambda p: p["product_id"])).alias("recommended_products"),
                    stamp.cast("timestamp_ntz").alias("last_updated")))


def product_recommendations_from_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshed recommendation documents for every user with a document or a review."""
    reviews = read_table(spark, tables_dir, "review_docs")
    docs = read_table(spark, tables_dir, "recommendation_docs")
    users = docs.select("user_id").union(reviews.select("user_id")).distinct()
    return refresh_recommendations(users, reviews)


# Brute-force statement of the same result (every user against every
# product), for the tests; fine on small tables only.
PRODUCT_RECOMMENDATIONS_FROM_REVIEWS_SQL = """
WITH r AS (SELECT user_id, product_id, rating FROM review_docs WHERE moderation_status <> 'rejected'),
c AS (SELECT avg(rating) AS c FROM r),
p AS (SELECT product_id,
             (CAST(sum(rating) AS DOUBLE) + CAST(5 AS DOUBLE) * (SELECT c FROM c))
               / (CAST(count(*) AS DOUBLE) + CAST(5 AS DOUBLE)) AS score
      FROM r GROUP BY product_id),
ranked AS (SELECT product_id, row_number() OVER (ORDER BY score DESC, product_id) AS rk FROM p),
users AS (SELECT user_id FROM recommendation_docs UNION SELECT user_id FROM review_docs),
cand AS (
  SELECT u.user_id, k.product_id, k.rk FROM users u, ranked k
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.user_id AND r.product_id = k.product_id)
),
top AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rk) AS n FROM cand)
SELECT user_id, coalesce(list(product_id ORDER BY rk) FILTER (n <= 3), []) AS recommended_products,
       (SELECT max(submitted_at) FROM review_docs) AS last_updated
FROM users LEFT JOIN top USING (user_id) GROUP BY user_id"""
