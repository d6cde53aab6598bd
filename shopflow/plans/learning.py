"""Learned jobs: a department classifier for products and review-based recommendations.

Both use Spark ML estimators, which train with distributed passes over the data; the
only values collected to the driver are the department labels (a short list).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.best_scores import best_unseen
from shopflow.operators.keys import dense_keys
from shopflow.sources.tables import read_table

HOLDOUT_MODULUS = 5
TEXT_FEATURES = 1 << 14
DESCRIPTION_WEIGHT = 0.3
PENALTY = 0.001
RECOMMENDATIONS = 10


def labeled_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their name, description and ``department`` (NULL if unlabeled)."""
    cats = categories.groupBy("category_id").agg(F.min("category_name").alias("_name"))
    dept = F.lower(F.substring_index(F.col("_name"), "|", 1))
    joined = products.join(cats, "category_id", "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("product_name"), F.lit("")).alias("product_name"),
        F.coalesce(F.col("about_product"), F.lit("")).alias("about_product"),
        dept.alias("department"),
    )


def _word_weights(text: str, out: str) -> list:
    """Stages from a text column to its words' TF-IDF weights, scaled to length 1."""
    return [
        RegexTokenizer(inputCol=text, outputCol=f"{out}_list", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol=f"{out}_list", outputCol=f"{out}_tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol=f"{out}_tf", outputCol=f"{out}_idf"),
        Normalizer(inputCol=f"{out}_idf", outputCol=out),
    ]


def category_classifier(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Train on labeled products (product_id % 5 != 0) and predict every product's department.

    Features are hashed TF-IDF weights of the words of name and description, each scaled
    to length 1; descriptions are mostly generic prose and count ``DESCRIPTION_WEIGHT``
    times as much as names. The model is
    multinomial logistic regression (each iteration is one distributed pass over the
    training products). ``confidence`` is the probability of the predicted department.
    """
    data = labeled_products(products, categories)
    train = data.where(F.col("department").isNotNull() & (F.col("product_id") % HOLDOUT_MODULUS != 0))
    indexer = StringIndexer(inputCol="department", outputCol="label").fit(train)
    weights = Vectors.dense([DESCRIPTION_WEIGHT] * TEXT_FEATURES)
    stages = [
        *_word_weights("product_name", "name_words"),
        *_word_weights("about_product", "description_words"),
        ElementwiseProduct(inputCol="description_words", outputCol="weighted_words", scalingVec=weights),
        VectorAssembler(inputCols=["name_words", "weighted_words"], outputCol="features"),
        # standardized features would undo the weights
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=PENALTY, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train))
    scored = model.transform(data)
    named = IndexToString(inputCol="prediction", outputCol="predicted_department", labels=indexer.labels).transform(scored)
    return named.select(
        "product_id", "predicted_department",
        F.array_max(vector_to_array("probability")).cast("double").alias("confidence"),
    )


def review_recommendations(staged: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """Up to k products per reviewer that they have not reviewed, ranked by an ALS model.

    The model is implicit-feedback ALS over (reviewer, product, number of reviews).
    Reviewer and product ids get dense integer keys with the distributed key operator.
    Reviewed products are left out before the best are chosen, so every reviewer gets k
    products whenever the catalog has k that they have not reviewed.
    """
    pairs = staged.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "user_id", "product_id"
    ).agg(F.countDistinct("review_id").cast("float").alias("strength"))
    users = dense_keys(pairs.select("user_id").distinct(), ["user_id"], "uid")
    items = dense_keys(pairs.select("product_id").distinct(), ["product_id"], "pid")
    coded = pairs.join(users, "user_id").join(items, "product_id").select(
        F.col("uid").cast("int"), F.col("pid").cast("int"), "strength"
    )
    als = ALS(userCol="uid", itemCol="pid", ratingCol="strength", implicitPrefs=True, rank=10, maxIter=8,
              regParam=0.05, alpha=10.0, seed=42, coldStartStrategy="drop", checkpointInterval=4)
    model = als.fit(coded)
    top = best_unseen(model.userFactors, model.itemFactors, coded.select("uid", "pid"), k)
    return (
        model.transform(top.drop("score"))
        .join(users.select(F.col("uid").cast("int").alias("uid"), "user_id"), "uid")
        .join(items.select(F.col("pid").cast("int").alias("pid"), "product_id"), "pid")
        .select("user_id", "product_id", "rank", F.col("prediction").cast("double").alias("score"))
    )


def run_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted departments for every stored product."""
    return category_classifier(read_table(spark, tables_dir, "product"), read_table(spark, tables_dir, "product_category"))


def run_review_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product recommendations for every staged reviewer."""
    return review_recommendations(read_table(spark, tables_dir, "staged_review"))
