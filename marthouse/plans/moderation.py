"""Review moderation: learn approve/reject decisions and score the pending queue.

Reviews already moderated (``approved`` or ``rejected``) train a logistic
regression over:

* the review text, stripped of markup, tokenized, hashed into a fixed-size
  term space and weighted by inverse document frequency;
* the moderation flags (one indicator per flag value);
* the rating and simple text signals (length, links, markup).

Every step is a Spark ML stage: the features are computed per partition,
IDF and the model are fitted with distributed aggregations, and scoring is
a narrow map over the pending reviews. Nothing is sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.sources.files import read_table

LABELS = {"approved": 0.0, "rejected": 1.0}
PENDING = "pending"


def review_features(reviews: DataFrame) -> DataFrame:
    """Columns the pipeline reads: clean text, flags, rating and text signals."""
    text = F.coalesce(F.col("review_text"), F.lit(""))
    return reviews.select(
        "*",
        F.regexp_replace(text, r"<[^>]*>", " ").alias("clean_text"),
        F.coalesce(F.col("flags"), F.array().cast("array<string>")).alias("flag_list"),
        F.col("rating").cast("double").alias("rating_d"),
        F.log1p(F.length(text)).alias("log_length"),
        F.when(text.rlike(r"(?i)https?://|www\."), 1.0).otherwise(0.0).alias("has_link"),
        F.when(text.rlike(r"<[^>]+>"), 1.0).otherwise(0.0).alias("has_markup"))


def moderation_pipeline(num_features: int = 1 << 14, reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="clean_text", outputCol="tokens", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        CountVectorizer(inputCol="flag_list", outputCol="flag_vec", binary=True),
        VectorAssembler(inputCols=["tfidf", "flag_vec", "rating_d", "log_length", "has_link", "has_markup"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=15),
    ])


def labelled(reviews: DataFrame) -> DataFrame:
    """Moderated reviews with a numeric label (1 = rejected)."""
    return (review_features(reviews.where(F.col("moderation_status").isin(*LABELS)))
            .withColumn("label", F.when(F.col("moderation_status") == "rejected", 1.0).otherwise(0.0)))


def train(reviews: DataFrame) -> PipelineModel:
    return moderation_pipeline().fit(labelled(reviews))


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted model (every stage, IDF weights and coefficients included)."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Decision and rejection probability for each review."""
    scored = model.transform(review_features(reviews))
    p_reject = vector_to_array("probability")[1]
    return scored.select(
        "review_id", "user_id", "product_id", "rating",
        F.when(p_reject >= 0.5, "rejected").otherwise("approved").alias("predicted_status"),
        p_reject.alias("p_reject"))


def held_out_metrics(reviews: DataFrame, folds: int = 3, fewest: int = 10) -> DataFrame:
    """Accuracy, and precision and recall of each class, over moderated reviews.

    Every review is judged by a model trained on the other folds. With fewer than ``fewest`` reviews of a
    class no model is trained, and only the numbers of reviews are given.
    """
    spark = reviews.sparkSession
    moderated = reviews.where(F.col("moderation_status").isin(*LABELS))
    sizes = {**dict.fromkeys(LABELS, 0), **{r[0]: r[1] for r in moderated.groupBy("moderation_status").count().collect()}}
    columns = ["n_predicted bigint", "n_correct bigint", "precision double", "recall double", "accuracy double"]
    if min(sizes.values()) < fewest:
        return spark.createDataFrame([(name, n, *[None] * len(columns)) for name, n in sizes.items()],
                                     ", ".join(["class string", "n_reviews bigint", *columns]))
    fold = F.pmod(F.xxhash64("review_id"), F.lit(folds))
    judged = reduce(DataFrame.unionByName, [
        train(moderated.where(fold != k)).transform(labelled(moderated.where(fold == k))).select("label", "prediction")
        for k in range(folds)])
    classes = F.array(*[F.struct(F.lit(name).alias("class"), F.lit(label).alias("is")) for name, label in LABELS.items()])
    actual, predicted = F.col("label") == F.col("is"), F.col("prediction") == F.col("is")
    both = Window.partitionBy(F.lit(1))  # over the two classes
    return (judged.select("*", F.inline(classes)).groupBy("class").agg(
        F.count_if(actual).alias("n_reviews"), F.count_if(predicted).alias("n_predicted"),
        F.count_if(actual & predicted).alias("n_correct"))
        .select("*", F.try_divide("n_correct", "n_predicted").alias("precision"),
                F.try_divide("n_correct", "n_reviews").alias("recall"),
                (F.sum("n_correct").over(both) / F.sum("n_reviews").over(both)).alias("accuracy")))


def review_moderation_classifier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the moderation model decides on reviews it was not trained on."""
    return held_out_metrics(read_table(spark, tables_dir, "review_docs"))


def review_moderation_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on every moderated review; score every pending review."""
    reviews = read_table(spark, tables_dir, "review_docs")
    model = train(reviews)
    return score(model, reviews.where(F.col("moderation_status") == PENDING))
