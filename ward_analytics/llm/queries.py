"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ward_analytics.llm.chosen_path import similar_groups
from ward_analytics.llm.line_winnowing import drop_repeated_lines
from ward_analytics.llm.page_text import extract_text
from ward_analytics.llm.piece_viterbi import PieceModel, encode_pieces, model_path
from ward_analytics.llm.quality_votes import learn_voters, score_quality
from ward_analytics.llm.source_mixing import count_copies
from ward_analytics.llm.spaced_seeds import find_passages
from ward_analytics.llm.syncmers import compare_with_next
from ward_analytics.llm.token_alignment import measure_alignment
from ward_analytics.llm.wavelet_shards import read_shards, write_shards


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(parts: int) -> Column:
    """True for one in ``parts`` documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one in five labels is held out to measure the scores."""
    docs = read(spark, folder, "documents")
    voters = learn_voters(docs, read(spark, folder, "labels").where(~held_out(5)))
    return score_quality(docs, voters).select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike neighbours are."""
    return compare_with_next(read(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read(spark, folder, "pages"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return drop_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "n_lines_dropped")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document and return where each stands in the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_shards(write_shards(read(spark, folder, "documents"), tokenizer))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_pieces(read(spark, folder, "documents"), PieceModel.load(model_path()))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to, and its number of links."""
    return similar_groups(read(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2, 1, 5, 2, 1 and so on by name."""
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("place") % 3 + 1).cast("int"))
    mixed = count_copies(read(spark, folder, "documents"), weight)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of a byte-level and a SentencePiece tokenizer match in every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return measure_alignment(read(spark, folder, "documents"), tokenizer, model_path())
