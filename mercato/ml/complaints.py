"""Recognising complaints by the text of a review."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.addresses import plain_letters
from ..plans.reviews import current_reviews
from ..session import scratch_path

CUTOFF = dt.date(2018, 1, 1)
WORST_SCORES = 2
FEATURES = 1 << 16


def complaint_model(reviews: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Probability that each review from ``cutoff`` on is a complaint, learned from those before.

    A complaint has a score of 1 or 2.  Only the comment is read: its words and word pairs,
    without case and accents, are hashed into the features of a logistic regression.  Reviews
    without a comment are left out.  Without earlier reviews every probability is 0.5.
    """
    spark = reviews.sparkSession
    path = scratch_path(spark, "comments")
    commented = current_reviews(reviews).where("review_comment IS NOT NULL")
    early = (F.to_date("review_created_at") < F.lit(cutoff)).alias("early")
    commented.select("review_id", early, (F.col("review_score") <= WORST_SCORES).cast("double").alias("label"), plain_letters("review_comment").alias("text")).write.parquet(path)
    rows = spark.read.parquet(path)
    known, new = rows.where("early"), rows.where("NOT early").drop("label")
    if known.isEmpty():
        return new.select("review_id", F.lit(0.5).alias("complaint_probability"))
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(known)
    return model.transform(new).select("review_id", vector_to_array("probability")[1].alias("complaint_probability"))
