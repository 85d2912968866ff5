"""Predict a title's rating from its catalog attributes with Spark ML.

Features come only from title_basics: title type, adult flag, decade,
running time, whether a series has ended, and the genre list. The model is a
regularized linear regression fitted by Spark ML's distributed solver; the
feature pipeline (indexing, one-hot and genre counting) is fitted on the
training titles only.

Labels are the ratings of titles with exactly one distinct averageRating.
Titles whose id ends in the holdout digit are never used for fitting, so the
quality on them is an honest estimate.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions import columns as C

HOLDOUT_DIGIT = "7"
MIN_RATING, MAX_RATING = 1.0, 10.0


def title_features(titles: DataFrame) -> DataFrame:
    """One row per distinct tconst with model inputs (rows with equal tconst are copies)."""
    t = titles.dropDuplicates(["tconst"])
    runtime = F.col("runtimeMinutes")
    return t.select(
        "tconst",
        F.coalesce(F.col("titleType"), F.lit("<none>")).alias("type_s"),
        F.coalesce(C.decade_of("startYear").cast("string"), F.lit("<none>")).alias("decade_s"),
        F.col("isAdult").cast("double").alias("adult"),
        F.when(runtime.isNull(), 1.0).otherwise(0.0).alias("no_runtime"),
        F.log1p(F.least(F.greatest(F.coalesce(runtime, F.lit(0)), F.lit(0)), F.lit(1000)).cast("double")).alias("log_runtime"),
        F.when(F.col("endYear").isNotNull(), 1.0).otherwise(0.0).alias("ended"),
        F.array_distinct(C.array_or_empty("genres")).alias("genre_list"),
    )


def title_labels(ratings: DataFrame) -> DataFrame:
    """(tconst, label) for titles whose rating rows agree on one averageRating."""
    return (
        ratings.groupBy("tconst")
        .agg(F.count_distinct("averageRating").alias("_k"), F.min("averageRating").alias("_r"))
        .where(F.col("_k") == 1)
        .select("tconst", F.col("_r").cast("double").alias("label"))
    )


def is_holdout(tconst: str = "tconst") -> F.Column:
    return F.col(tconst).endswith(HOLDOUT_DIGIT)


def _pipeline(genres: int) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="type_s", outputCol="type_i", handleInvalid="keep"),
            StringIndexer(inputCol="decade_s", outputCol="decade_i", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_i", "decade_i"], outputCols=["type_v", "decade_v"], handleInvalid="keep"),
            CountVectorizer(inputCol="genre_list", outputCol="genre_v", binary=True, minDF=1.0, vocabSize=max(1, genres)),
            VectorAssembler(
                inputCols=["type_v", "decade_v", "genre_v", "adult", "no_runtime", "log_runtime", "ended"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=50),
        ]
    )


def predict_title_rating(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(tconst, predicted_rating) for every distinct title, rated or not."""
    features = title_features(titles)
    training = features.join(title_labels(ratings), "tconst", "inner").where(~is_holdout())
    # Every stage reads the training rows, some many times.
    training = training.persist(StorageLevel.DISK_ONLY)
    genres = training.select(F.explode("genre_list")).distinct().count()
    model = _pipeline(genres).fit(training)
    training.unpersist()
    scored = model.transform(features)
    return scored.select(
        "tconst",
        F.least(F.greatest(F.col("prediction"), F.lit(MIN_RATING)), F.lit(MAX_RATING)).alias("predicted_rating"),
    )
