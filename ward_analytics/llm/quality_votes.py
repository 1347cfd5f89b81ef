"""Text quality by the votes of similar labelled texts.

Every text becomes a latent-semantic vector: counts of hashed byte triples and
of repeated words, weighted by how rare they are among the labelled texts and
projected on the main directions of those. A text's score is the mean label of
the labelled texts nearest to it by cosine, each weighted by its similarity.

The labelled vectors are a sample of at most ``MAX_LABELLED`` rows, which bounds
what is sent to the tasks; every document is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ward_analytics.llm.text_arrays import SPACES, byte_map, text_bytes, word_hashes

MAX_LABELLED = 6000
TERMS = 1536
DIRECTIONS = 64
NEIGHBOURS = 15
REPEATS = 2.0
KEEP_FROM = 0.3


@dataclass(frozen=True)
class Voters:
    """Labelled texts as unit vectors, with the weights that make a vector of any text."""

    weight: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vectors_of(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weight) @ self.projection)

    def scores(self, texts: pa.Array, block: int = 256) -> np.ndarray:
        """Score of each text, 0 to 1; a text without any similar one gets the mean label."""
        out = [np.zeros(0)]
        near = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), block):
            cosine = self.vectors_of(term_counts(texts[at : at + block])) @ self.vectors.T
            best = np.argpartition(cosine, -near, axis=1)[:, -near:]
            votes = np.clip(np.take_along_axis(cosine, best, 1), 0, 1).astype(np.float64) ** 4
            total = votes.sum(1)
            score = (votes * self.labels[best]).sum(1) / np.where(total > 0, total, 1)
            out.append(np.where(total > 0, score, self.labels.mean()))
        return np.clip(np.concatenate(out), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.sqrt((rows * rows).sum(1, keepdims=True))
    return (rows / np.where(length > 0, length, 1)).astype(np.float32)


def _weighted(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Rows of weighted terms; the share of words that repeat the one before has a fixed weight."""
    rows = _unit(np.log1p(counts[:, :-2]) * weight[:-2])
    repeated = REPEATS * counts[:, -1:] / np.maximum(counts[:, -2:-1], 1)
    return np.hstack([rows, repeated]).astype(np.float32)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte triples of each text; the last two count words and repeated words."""
    raw, bounds = text_bytes(texts)
    counts = np.zeros((len(texts), TERMS), np.float32)
    letters = raw.astype(np.uint32)
    triples = (letters[:-2] * np.uint32(8191) * np.uint32(131071) + letters[1:-1] * np.uint32(65599) + letters[2:]) * np.uint32(2654435761)
    bins = (triples >> np.uint32(12)) % np.uint32(TERMS - 2) if len(raw) > 2 else np.zeros(0, np.uint32)
    words, first = word_hashes(raw, bounds, byte_map(SPACES))
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1, np.int64)
    for i in range(len(texts)):
        begin, end = bounds[i], bounds[i + 1]
        if end - begin > 2:
            counts[i] += np.bincount(bins[begin : end - 2], minlength=TERMS)
        if first[i + 1] > first[i]:
            counts[i, -2] = first[i + 1] - first[i]
            counts[i, -1] = again[first[i + 1] - 1] - again[first[i]]
    return counts


def learn_voters(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Voters:
    """Vectors of the labelled documents, or of ``max_labelled`` of them picked by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1);
    rows without an id or a label teach nothing, and repeated ids count once.
    Without any labelled document there is nothing to learn, which is an error.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.minimum(term_counts(batch.column(0)), 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in counts], pa.binary()), batch.column(1).cast(pa.float64())], ["counts", "quality"])

    found = rows.mapInArrow(counted, "counts binary, quality double").toArrow()
    if not found.num_rows:
        raise ValueError("no labelled document to learn from")
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.uint16).reshape(-1, TERMS).astype(np.float32)
    labels_of = found["quality"].to_numpy()
    order = np.lexsort([labels_of, *counts[:, :8].T])
    counts, labels_of = counts[order], labels_of[order]
    weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + np.float32(0.2)
    rows_of = _weighted(counts, weight)
    _, directions = np.linalg.eigh(rows_of.T @ rows_of)
    projection = np.ascontiguousarray(directions[:, ::-1][:, :DIRECTIONS], np.float32)
    return Voters(weight, projection, _unit(rows_of @ projection), labels_of)


def score_quality(docs: DataFrame, voters: Voters) -> DataFrame:
    """doc_id, score and predicted for every row of ``docs``; null and empty texts are scored too."""
    known = docs.sparkSession.sparkContext.broadcast(voters)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = known.value.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= KEEP_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double, predicted int")


def keep_good(docs: DataFrame, voters: Voters) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``KEEP_FROM`` or more."""
    known = docs.sparkSession.sparkContext.broadcast(voters)
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known.value.scores(batch.column(at)) >= KEEP_FROM))

    return docs.mapInArrow(kept, docs.schema)
