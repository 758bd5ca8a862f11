"""Revenue model: predict a clean movie's revenue from what is known before
release (budget, genres, original language, runtime, collection, year).

Built with Spark MLlib, so feature extraction and training run distributed.
Movies are split into training and held-out sets by a hash of their id
(stable across runs and partitionings); the job reports held-out accuracy
next to the accuracy of always predicting the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.text import distinct_pieces
from reelflow.plans import movies

#: Share of movies held out for evaluation.
HOLDOUT = 0.2
#: Every genre gets a feature, however many there are.
ALL_GENRES = 2**31 - 1


def model_frame(clean: DataFrame) -> DataFrame:
    """Features and label of movies with a known revenue."""
    return (clean.filter(F.col("revenue_musd").isNotNull())
                 .select("id",
                         F.col("revenue_musd").alias("label"),
                         F.coalesce("budget_musd", F.lit(0.0)).alias("budget"),
                         F.col("budget_musd").isNull().cast("double").alias("budget_unknown"),
                         F.coalesce("runtime", F.lit(0.0)).alias("runtime"),
                         F.coalesce(F.year("release_date"), F.lit(0)).cast("double").alias("year"),
                         F.col("belongs_to_collection").isNotNull().cast("double").alias("in_collection"),
                         F.coalesce("original_language", F.lit("?")).alias("language"),
                         F.coalesce(distinct_pieces(F.col("genres")), F.array().cast("array<string>"))
                          .alias("genre_list"),
                         (F.pmod(F.xxhash64("id"), F.lit(100)) < int(HOLDOUT * 100)).alias("held_out")))


def revenue_pipeline(seed: int = 42) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="language", outputCol="language_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="language_ix", outputCol="language_vec", handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, vocabSize=ALL_GENRES),
        VectorAssembler(inputCols=["budget", "budget_unknown", "runtime", "year", "in_collection",
                                   "language_vec", "genre_vec"], outputCol="features"),
        # An averaged forest: revenues are heavy-tailed and the per-genre
        # samples small, where boosted trees overfit.
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=50, maxDepth=6, seed=seed),
    ])


def revenue_model(clean: DataFrame) -> DataFrame:
    """Train on the training movies; one row of held-out accuracy."""
    config.ensure_checkpoint_dir(clean.sparkSession)
    frame = model_frame(clean).checkpoint()  # read by every pass of the training
    train = frame.filter(~F.col("held_out"))
    test = frame.filter(F.col("held_out"))
    model = revenue_pipeline().fit(train)
    scored = model.transform(test)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(scored)
    r2 = RegressionEvaluator(labelCol="label", metricName="r2").evaluate(scored)
    mean = train.agg(F.avg("label")).first()[0] or 0.0
    held = F.col("held_out")
    return frame.agg(
        F.lit("random_forest").alias("model"),
        F.count_if(~held).alias("n_train"),
        F.count_if(held).alias("n_test"),
        F.lit(rmse).alias("rmse"),
        F.lit(r2).alias("r2"),
        F.sqrt(F.avg(F.when(held, (F.col("label") - F.lit(mean)) ** 2))).alias("baseline_rmse"))


def revenue_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_model(movies.clean_movies_from(spark, folder))
