"""A small sentiment classifier learned from labelled texts: a yardstick for language models, and a stand-in for them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labels of the texts: bearish, bullish and neutral.
LABELS = [0, 1, 2]
NEUTRAL = 2


def fit_baseline(labelled: DataFrame, buckets: int = 1 << 16, strength: float = 0.001) -> PipelineModel | None:
    """Learn ``label`` from the words and pairs of words of ``text``; None if no row has both.

    Words are hashed into ``buckets``, so the model's size does not grow with the vocabulary. ``strength`` is that of
    the regularisation."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("label").isin(LABELS)).select("text", F.col("label").cast("double").alias("label"))
    if rows.isEmpty():
        return None
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}$%']+")
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    hashed = [HashingTF(numFeatures=buckets, binary=True, inputCol=c, outputCol=f"{c}_hashed") for c in ("words", "pairs")]
    together = VectorAssembler(inputCols=["words_hashed", "pairs_hashed"], outputCol="features")
    return Pipeline(stages=[words, pairs, *hashed, together, LogisticRegression(family="multinomial", regParam=strength, maxIter=100)]).fit(rows)


def predict(model: PipelineModel | None, texts: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``predicted_label`` of each row with a ``text``; neutral without a model. Equal texts get equal labels."""
    rows = texts.where(F.col("text").isNotNull()).select(F.struct(*keep).alias("kept"), "text")
    found = rows.withColumn("prediction", F.lit(NEUTRAL)) if model is None else model.transform(rows)
    return found.select("kept.*", F.col("prediction").cast("int").alias("predicted_label"))


def right_per_label(predicted: DataFrame) -> DataFrame:
    """Per true ``label``: rows, rightly predicted ones and their share."""
    counts = predicted.where(F.col("label").isin(LABELS)).groupBy("label").agg(F.count("*").alias("n"), F.count(F.when(F.col("label") == F.col("predicted_label"), 1)).alias("n_right"))
    return counts.withColumn("share_right", F.col("n_right") / F.col("n"))
