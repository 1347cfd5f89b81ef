"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before kept, and all but the last
return rows with the same columns. ``run`` applies them, storing the documents
between stages in the shared work folder, so that a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ward_analytics.llm.chosen_path import drop_similar
from ward_analytics.llm.line_winnowing import drop_repeated_lines
from ward_analytics.llm.piece_viterbi import PieceModel, encode_pieces, model_path
from ward_analytics.llm.quality_votes import keep_good, learn_voters
from ward_analytics.llm.spaced_seeds import drop_leaked
from ward_analytics.sources.storage import job_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, judged by the labelled ones."""
    everything = spark.read.parquet(f"{folder}/documents.parquet")
    return keep_good(docs, learn_voters(everything, spark.read.parquet(f"{folder}/labels.parquet")))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    cut = drop_repeated_lines(docs)
    size = F.when(F.col("n_lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", size).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of similar ones."""
    return drop_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(docs, PieceModel.load(model_path()))


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_repeats),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("sentencepiece", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the token ids of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
