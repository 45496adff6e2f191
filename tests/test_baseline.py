"""The baseline classifier on held-out texts, and what it writes."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from signalforge.operators import baseline
from signalforge.plans import training
from signalforge.sources.sinks import current_run
from tests.conftest import data_dir


def test_held_out_labels_are_predicted(spark, scratch):
    folder = data_dir("sf0.1")
    predicted = training.baseline_sentiment_model(spark, folder, output_dir=scratch)
    corpus = spark.read.parquet(f"{folder}/corpus_texts.parquet").where("split = 'validation' AND text IS NOT NULL")
    assert predicted.count() == corpus.count()
    run = current_run(spark, scratch)
    shares = {r.label: (r.n, r.share_right) for r in spark.read.parquet(f"{run}/right_per_label").collect()}
    assert sum(n * share for n, share in shares.values()) >= 0.9 * sum(n for n, _ in shares.values())
    assert all(share >= 0.8 for n, share in shares.values() if n >= 50)
    again = baseline.predict(PipelineModel.load(f"{run}/model"), corpus, ["text_id"])
    assert again.exceptAll(predicted).isEmpty()
    assert not spark.read.parquet(f"{run}/failed_posts").where(F.col("predicted_label").isNull()).count()


def test_without_labels_all_texts_are_neutral(spark):
    texts = spark.createDataFrame([(1, "up", None), (2, None, 1), (3, "", 7)], "text_id long, text string, label int")
    model = baseline.fit_baseline(texts)
    assert model is None and sorted(map(tuple, baseline.predict(model, texts, ["text_id"]).collect())) == [(1, 2), (3, 2)]
