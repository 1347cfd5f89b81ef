"""Fingerprints of texts from closed syncmers.

A run of ``K`` characters is a closed syncmer if the smallest of its inner runs
of ``S`` characters is its first or its last. Whether a run is chosen depends
on the run alone, so equal passages yield equal anchors wherever they stand.
All anchors of a text fall into ``SLOTS`` slots by their hash; the fingerprint
keeps 16 bits of the smallest hash in each slot and the place of that anchor in
the text, as fixed-length hexadecimal. Two texts are alike as far as they share
anchors that stand in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ward_analytics.llm.text_arrays import mix, seeds

K, S = 16, 8
SLOTS = 128
_EMPTY = np.uint64(2**64 - 1)
_STEP = 1 << 19
_SLOT = np.dtype([("hash", ">u2"), ("at", ">u4")])


def _rolling(chars: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` characters."""
    h = np.zeros(len(chars) - n + 1, np.uint64)
    for k, seed in enumerate(seeds(n)):
        h += chars[k : k + len(h)] * (seed | np.uint64(1))
    return mix(h)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of ``text``.

    A text shorter than ``K`` characters has one anchor, the whole text; an
    empty text has none.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(chars):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(chars) < K:
        return np.zeros(1, np.int64), _rolling(chars, len(chars))
    at, hashes = [], []
    for begin in range(0, len(chars) - K + 1, _STEP):
        part = chars[begin : begin + _STEP + K - 1]
        inner = _rolling(part, S)
        span = K - S + 1
        n = len(inner) - span + 1
        least, width = inner, 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen = np.flatnonzero((inner[:n] == least) | (inner[span - 1 :] == least))
        at.append(chosen + begin)
        hashes.append(mix(inner[chosen] + mix(inner[chosen + span - 1])))
    return np.concatenate(at), np.concatenate(hashes)


def slots(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Smallest anchor hash in each slot and where it stands first; slots without an anchor hold the largest value."""
    least, place = np.full(SLOTS, _EMPTY), np.zeros(SLOTS, np.int64)
    at, hashes = anchors(text)
    slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
    np.minimum.at(least, slot, hashes)
    chosen = np.flatnonzero(hashes == least[slot])[::-1]
    place[slot[chosen]] = at[chosen]
    return least, place


def as_text(least: np.ndarray, place: np.ndarray) -> str:
    """The fingerprint as hexadecimal, twelve digits a slot: four of the hash (ffff: empty), eight of the place."""
    made = np.zeros(SLOTS, _SLOT)
    made["hash"] = np.where(least == _EMPTY, np.uint64(0xFFFF), (least >> np.uint64(16)) % np.uint64(0xFFFF))
    made["at"] = place
    return made.tobytes().hex()


def in_order(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    ends: list[int] = []
    for at in places.tolist():
        i = bisect_left(ends, at)
        ends[i : i + 1] = [at]
    return len(ends)


def likeness(one: str, other: str) -> float:
    """Estimated share of content that two fingerprinted texts have in common, 0 to 1.

    Slots that agree, in the order of both texts, estimate the anchors in both out
    of those in either; the result is twice the common part over the sum of both. Equal texts give
    1, also two empty ones.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), _SLOT) for x in (one, other))
    used = (a["hash"] != 0xFFFF) | (b["hash"] != 0xFFFF)
    equal = np.flatnonzero(used & (a["hash"] == b["hash"]))
    same = in_order(b["at"][equal[np.argsort(a["at"][equal])]]) / used.sum()
    return float(2 * same / (1 + same))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row; a null text counts as empty."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [as_text(*slots(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(made, f"doc_id {kind}, fingerprint string")


def edit_to_next(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text and its next document, in descending doc_id.

    The last document is followed by the first. Ids are cut into ranges, and
    the first document of a range is also sent to the range before it, so each
    text moves once (that of one document per range twice), and a task reads
    its range in order holding two texts at a time. Ids must be unique; rows
    without an id have no place in the order and are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 1000 * parts)).first()[0] or []))
    place = F.array_size(F.filter(F.lit(cuts) if cuts else F.array(), lambda c: c <= F.col("doc_id")))
    # One row per range: at most as many as there are shuffle partitions.
    tops = sorted((r.range, r.top) for r in docs.groupBy(place.alias("range")).agg(F.max("doc_id").alias("top")).collect())
    before = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    again = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.lit(None).cast("map<bigint,int>")
    sent = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.explode(F.array_compact(F.array(F.struct(place.alias("range"), F.lit(False).alias("extra")), F.when(F.element_at(again, F.col("doc_id")).isNotNull(), F.struct(F.element_at(again, F.col("doc_id")).alias("range"), F.lit(True).alias("extra")))))).alias("to"),
    )
    ordered = sent.select("to.range", "to.extra", "doc_id", "text").repartition(parts, "range").sortWithinPartitions("range", "extra", F.desc("doc_id"))
    return ordered.mapInArrow(_compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last, rows = None, []
    for batch in batches:
        for place, extra, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            this = (place, doc_id, text, as_text(*slots(text)), extra)
            if last and last[0] == place and not last[4]:
                edited = edit_to_next(last[2], text)
                edited_print = as_text(*slots(edited))
                rows.append((last[1], len(last[2]), hashlib.sha256(edited.encode()).hexdigest(), last[3], edited_print, likeness(last[3], edited_print), likeness(last[3], this[3])))
            last = this
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows])
            rows = []
