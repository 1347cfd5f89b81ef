"""Benchmark passages in training documents, also with some words replaced.

Fixed masks pick some positions of a run of words and ignore the others, so a
replaced word spoils only the masks that look at it. Hashes of masked runs of
the benchmark are joined with those of every document; around each hit the two
word sequences are laid side by side and compared.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ward_analytics.llm.text_arrays import SPACES, byte_map, mix, seeds, text_bytes, word_hashes

#: 1: the word counts, 0: it is ignored.
MASKS = ("1110111", "1101011001", "11001010011", "111111")
SHORTEST = min(map(len, MASKS))
MIN_EQUAL = 12
#: Of items too short for ``MIN_EQUAL`` words, this share must agree.
MIN_SHARE = 0.75
#: Items of fewer words are everyday phrases: they are found, but no reason to drop a document.
MIN_LEAKED = 3
MISMATCH = 2
BLOCK_BYTES = 8 << 20
_WORDS = byte_map(SPACES + string.punctuation.encode())


@dataclass(frozen=True)
class Passages:
    """Benchmark items as word hashes, and where each masked hash occurs in them."""

    items: list
    words: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    short: tuple[str, ...]

    @classmethod
    def of(cls, items: list, texts: pa.Array) -> Passages:
        words, first = word_hashes(*text_bytes(texts), _WORDS)
        found, lengths = [masked(words, first, MASKS)], np.diff(first)
        # Items shorter than all masks are looked up as a whole.
        short = tuple("1" * int(n) for n in np.unique(lengths) if 0 < n < SHORTEST)
        for mask in short:
            keys, places = masked(words, first, [mask])
            whole = np.isin(places, first[:-1][lengths == len(mask)])
            found.append((keys[whole], places[whole]))
        keys, places = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(keys, kind="stable")
        return cls(items, words, first, keys[order], places[order], short)

    def overlaps(self, words: np.ndarray) -> dict[int, tuple[int, int, int, int]]:
        """For one document's words: item -> (equal words, first word here, first word there, length)."""
        keys, at = masked(words, np.array([0, len(words)]), MASKS + self.short)
        low = np.searchsorted(self.keys, keys)
        hit = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == keys) if len(self.keys) else []
        if not len(hit):
            return {}
        low, high = low[hit], np.searchsorted(self.keys, keys[hit], "right")
        place = self.places[np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)])]
        shift = np.repeat(at[hit], high - low) - place
        item = np.searchsorted(self.first, place, "right") - 1
        found: dict[int, tuple[int, int, int, int]] = {}
        for i, s in np.unique(np.stack([item, shift]), axis=1).T:
            begin, end = max(self.first[i], -s), min(self.first[i + 1], len(words) - s)
            equal = self.words[begin:end] == words[begin + s : end + s]
            length = int(self.first[i + 1] - self.first[i])
            n, a, b = whole_stretch(equal) if length * MIN_SHARE < MIN_EQUAL else best_stretch(equal)
            if n >= needed(length) and n > found.get(i, (0,))[0]:
                found[int(i)] = (n, int(begin + s + a), int(begin + a - self.first[i]), b - a)
        return found


def needed(length: int) -> int:
    """How many words of an item with ``length`` words must agree; all, if it is shorter than the masks."""
    return length if length < SHORTEST else min(MIN_EQUAL, max(SHORTEST, math.ceil(MIN_SHARE * length)))


def masked(words: np.ndarray, first: np.ndarray, masks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under each of ``masks`` of all runs of words within one text, and where the runs begin."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n > 0:
            h = np.full(n, int("1" + mask, 2), np.uint64)
            for k, seed in enumerate(seeds(len(mask))):
                if mask[k] == "1":
                    h += words[k : k + n] * (seed | np.uint64(1))
            inside = np.flatnonzero(owner[:n] == owner[len(mask) - 1 :])
            keys.append(mix(h[inside]))
            at.append(inside)
    return np.concatenate(keys), np.concatenate(at)


def best_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Equal words, begin and end of the stretch where they most outweigh the replaced ones."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    begin = int(np.argmin(total[: end + 1]))
    return int(equal[begin:end].sum()), begin, end


def whole_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Equal words, and the stretch from the first to the last of them: short items count as a whole."""
    at = np.flatnonzero(equal)
    return (len(at), int(at[0]), int(at[-1]) + 1) if len(at) else (0, 0, 0)


def passage_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark (item_id, text) in blocks of about ``BLOCK_BYTES`` of text, so that any size fits a task."""
    rows = benchmark.select("item_id", "text").where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        yield Passages.of(part["item_id"].to_pylist(), part["text"])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    An item is found where at least ``MIN_EQUAL`` of its words (of shorter items,
    ``MIN_SHARE``) stand in the document in order, with few replaced words between.
    Items shorter than the shortest mask are found where all their words stand.
    Null and empty texts are never found. first_word and n_words give the place in the
    document, item_word that in the item, n_equal the words that agree.
    """
    kind, item_kind = (frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, n_equal int, first_word int, item_word int, n_words int"
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    found = None
    for block in passage_blocks(benchmark):
        known = docs.sparkSession.sparkContext.broadcast(block)

        def searched(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows = batch.column(0), []
                for i, overlaps in _search(batch.column(1), known.value):
                    rows += [(ids[i].as_py(), known.value.items[item], *place) for item, place in overlaps.items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "item_id", "n_equal", "first_word", "item_word", "n_words"]).cast(kinds)

        part = docs.select("doc_id", "text").mapInArrow(searched, schema)
        found = part if found is None else found.union(part)
    return found


def _search(texts: pa.Array, passages: Passages) -> Iterator[tuple[int, dict]]:
    words, first = word_hashes(*text_bytes(texts), _WORDS)
    for i in range(len(texts)):
        if overlaps := passages.overlaps(words[first[i] : first[i + 1]]):
            yield i, overlaps


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark passage of ``MIN_LEAKED`` words or more."""
    at = docs.columns.index("text")
    for block in passage_blocks(benchmark):
        known = docs.sparkSession.sparkContext.broadcast(block)

        def leaked(overlaps: dict) -> bool:
            return any(n >= MIN_LEAKED for n, *_ in overlaps.values())

        def kept(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[i for i, overlaps in _search(batch.column(at), known.value) if leaked(overlaps)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(kept, docs.schema)
    return docs
