"""Suggests a code or category for offers that came without one, from their texts.

A multinomial naive Bayes model is fitted by Spark on the hashed words of offers
that have a label; its size depends on the number of labels only."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash values of words.
FEATURES = 1 << 13


def suggest_labels(labelled: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (offer_id, text, actual) with the label that ``labelled``
    (text, label) suggests: offer_id, predicted, actual. Only texts are features.
    Null texts count as empty and get the most frequent label. Without labelled
    rows there is no suggestion."""
    labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "label").where("label is not null")
    asked = asked.select("offer_id", F.coalesce("text", F.lit("")).alias("text"), "actual")
    if labelled.isEmpty():
        return asked.select("offer_id", F.lit(None).cast("string").alias("predicted"), "actual")
    index = StringIndexer(inputCol="label", outputCol="index").fit(labelled)
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    model = Pipeline(stages=[words, counts, NaiveBayes(labelCol="index", featuresCol="features", predictionCol="best", smoothing=0.1)]).fit(index.transform(labelled))
    named = IndexToString(inputCol="best", outputCol="predicted", labels=index.labels)
    return named.transform(model.transform(asked)).select("offer_id", "predicted", "actual")
