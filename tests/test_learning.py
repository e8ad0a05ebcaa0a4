"""Moderation classifier and review-based recommendations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marthouse.plans import moderation as MOD
from marthouse.plans import recommendations as REC
from marthouse.sources.schemas import REVIEW_DOCS
from tests.conftest import assert_same_rows


def test_classifier_beats_majority_on_held_out_reviews(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.1/review_docs.parquet")
    moderated = reviews.where(F.col("moderation_status").isin("approved", "rejected"))
    train, test = moderated.randomSplit([0.8, 0.2], seed=11)
    model = MOD.train(train)
    scored = MOD.score(model, test).join(test.select("review_id", "moderation_status"), "review_id")
    n = scored.count()
    correct = scored.where(F.col("predicted_status") == F.col("moderation_status")).count()
    majority = test.groupBy("moderation_status").count().agg(F.max("count")).first()[0]
    assert correct / n > majority / n + 0.05


def test_classifier_scores_every_pending_review(spark, sf001):
    out = MOD.review_moderation_classifier(spark, sf001)
    pending = spark.read.parquet(f"{sf001}/review_docs.parquet").where("moderation_status = 'pending'")
    assert out.count() == pending.count()
    assert out.where((F.col("p_reject") < 0) | (F.col("p_reject") > 1)).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_recommendations_match_brute_force(spark, data_root, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(REC.product_recommendations_from_reviews(spark, tables), tables,
                     REC.PRODUCT_RECOMMENDATIONS_FROM_REVIEWS_SQL)


def test_free_rank_formula_skips_reviewed_products(spark):
    t = dt.datetime(2024, 5, 1)
    # Made-up reviews: p1 > p2 > p3 > p4 > p5 by rating; user u reviewed p1, p2 and p4.
    rows = [("r1", "u", "p1", "", 5, "approved", None, t), ("r2", "u", "p2", "", 5, "approved", None, t),
            ("r3", "v", "p1", "", 5, "approved", None, t), ("r4", "u", "p4", "", 2, "approved", None, t),
            ("r5", "v", "p3", "", 4, "approved", None, t), ("r6", "v", "p5", "", 1, "approved", None, t),
            ("r7", "v", "p2", "", 5, "rejected", None, t)]
    reviews = spark.createDataFrame(rows, REVIEW_DOCS)
    users = spark.createDataFrame([("u",), ("v",), ("w",)], "user_id string")
    got = {r.user_id: r.recommended_products for r in REC.refresh_recommendations(users, reviews).collect()}
    ranking = [r.product_id for r in REC.product_ranking(
        reviews.where("moderation_status != 'rejected'")).orderBy("rank").collect()]
    for user, seen in {"u": {"p1", "p2", "p4"}, "v": {"p1", "p3", "p5"}, "w": set()}.items():
        assert got[user] == [p for p in ranking if p not in seen][:3]


def test_a_user_who_reviewed_everything_gets_an_empty_list(spark):
    # Made-up reviews.
    rows = [("r1", "u", "p1", "", 5, "approved", None, dt.datetime(2024, 5, 1)),
            ("r2", "v", "p2", "", 4, "approved", None, dt.datetime(2024, 5, 1)),
            ("r3", "u", "p2", "", 4, "approved", None, dt.datetime(2024, 5, 1))]
    reviews = spark.createDataFrame(rows, REVIEW_DOCS)
    got = {r.user_id: r.recommended_products for r in REC.refresh_recommendations(
        reviews.select("user_id").distinct(), reviews).collect()}
    assert got == {"u": [], "v": ["p1"]}


def test_block_and_head_splits_give_the_same_picks(spark, odd):
    reviews = spark.read.parquet(f"{odd}/review_docs.parquet")
    ratings = reviews.where("moderation_status != 'rejected'").select("user_id", "product_id", "rating")
    users = reviews.select("user_id").distinct()
    ranking = REC.product_ranking(ratings)
    base = sorted(tuple(r) for r in REC.top_unreviewed(users, ratings, ranking).collect())
    tiny = sorted(tuple(r) for r in REC.top_unreviewed(users, ratings, ranking, block=2, head=2, salt=3).collect())
    assert base == tiny


def test_saved_model_scores_the_same(spark, sf001, scratch):
    reviews = spark.read.parquet(f"{sf001}/review_docs.parquet")
    model = MOD.train(reviews)
    MOD.save_model(model, f"{scratch}/model")
    pending = reviews.where("moderation_status = 'pending'")
    a = sorted((r.review_id, r.predicted_status) for r in MOD.score(model, pending).collect())
    b = sorted((r.review_id, r.predicted_status) for r in
               MOD.score(MOD.load_model(f"{scratch}/model"), pending).collect())
    assert a == b
