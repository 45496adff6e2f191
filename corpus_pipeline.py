"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalforge.llm.contamination import passage_hits
from signalforge.llm.language import detected, fit_language_model
from signalforge.llm.packing import sequences
from signalforge.llm.personal_data import mask_personal_data
from signalforge.llm.simhash import one_of_each_group
from signalforge.session import work_dir
from signalforge.sources.tables import read_table


#: Documents that a Python worker holds at once. Whole texts can be long, so far fewer than Spark's default.
DOCUMENTS_AT_ONCE = 500


def _hold_few(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_ONCE)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the language model rejects, such as those without a letter."""
    _hold_few(spark)
    return docs.where(detected(F.col("text"), fit_language_model(docs))["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _hold_few(spark)
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    _hold_few(spark)
    found = passage_hits(docs, read_table(spark, sf_dir, "benchmark"), found="benchmark_hits")
    return found.where(F.size("benchmark_hits.spans") == 0).select(*docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses, card and phone numbers by their kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    _hold_few(spark)
    return sequences(docs)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
