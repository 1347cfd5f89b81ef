"""Periodic runs in texts: stretches of words that repeat themselves back to back.

A run is a stretch of consecutive words that are equal at a distance of its
smallest period, at least twice as long as that, and as long as it can get. All
runs of a text are found from longest common extensions (how far two places of
the text read alike): every run has a Lyndon root, its smallest rotation, which
is the longest Lyndon word at some place for one of two opposite orders of the
words. So each place gives two candidates, which are extended to both sides.
Extensions to the right come from the suffix tree of the text, those to the left
from the tree of the reversed text; both are looked up in constant time as the
lowest point of an Euler tour between two leaves.

Building trees is the costly part. A run of ``MIN_LENGTH`` words or more is
covered by sequences of ``PROBE`` words that occur twice in the text, so trees are
built only for the stretches that such sequences cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ward_analytics.llm.text_arrays import byte_map, mix, runs_of, text_bytes, word_hashes

MIN_LENGTH = 12
#: A run of 12 words has 6 equal pairs at least, whatever its period.
PROBE = 6
_SLICE = 500


class SuffixTree:
    """Suffix tree of a sequence of positive numbers, built from left to right (Ukkonen).

    ``edges`` maps node * width + symbol to the child that the symbol leads to.
    The end of the text is the symbol 0. Node 0 is the root.
    """

    def __init__(self, symbols: list[int]) -> None:
        text = [*symbols, 0]
        self.n, self.width = len(text), max(text) + 1
        n, width, edges = self.n, self.width, {}
        begin, end, link, suffix = [0], [0], [0], [-1]
        node = edge = length = 0  # where the next suffix to insert leaves the tree
        first = 0  # the next suffix to insert
        for i, symbol in enumerate(text):
            unlinked = 0
            while first <= i:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    begin.append(i)
                    end.append(n)
                    link.append(0)
                    suffix.append(first)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    at = begin[child]
                    size = end[child] - at
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    if text[at + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # The edge is cut in two, and the suffix becomes a leaf of the node in between.
                    inner = len(begin)
                    edges[key] = inner
                    edges[inner * width + text[at + length]] = child
                    edges[inner * width + symbol] = inner + 1
                    begin += (at, i)
                    end += (at + length, n)
                    link += (0, 0)
                    suffix += (-1, first)
                    begin[child] = at + length
                    if unlinked:
                        link[unlinked] = inner
                    unlinked = inner
                first += 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = first
        self.edges, self.suffix = edges, suffix
        self.sizes = np.array(end) - np.array(begin)

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and how long a beginning each shares with the one before.

        Children are visited by rising or falling symbols, the end of the text first.
        """
        keys = np.fromiter(self.edges.keys(), np.int64, len(self.edges))
        parents, symbols = keys // self.width, keys % self.width
        # The tour takes nodes from the end of a stack, so the first child comes last.
        order = np.lexsort((np.where(symbols > 0, self.width - symbols, 0) if falling else symbols, parents))[::-1]
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))[order].tolist()
        ends = len(order) - np.searchsorted(parents[order[::-1]], np.arange(len(self.suffix) + 1))
        ends, sizes, suffix = ends.tolist(), self.sizes.tolist(), self.suffix
        leaves, shared = [], []
        stack, depths, lows = [0], [0], [0]
        while stack:
            node, depth, low = stack.pop(), depths.pop(), lows.pop()
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                shared.append(low)
                continue
            depth += sizes[node]
            own = children[ends[node + 1] : ends[node]]
            stack += own
            depths += [depth] * len(own)
            lows += [depth] * len(own)
            lows[-1] = low
        return np.array(leaves), np.array(shared)


class Extensions:
    """How far the text reads alike from two places, for many pairs at once."""

    def __init__(self, leaves: np.ndarray, shared: np.ndarray) -> None:
        self.place = np.empty(len(leaves), np.int64)
        self.place[leaves] = np.arange(len(leaves))
        self.lowest = [shared.astype(np.int32)]
        while (step := 1 << len(self.lowest) - 1) < len(leaves) // 2 + 1:
            self.lowest.append(np.minimum(self.lowest[-1][:-step], self.lowest[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length from ``a`` and ``b``, which differ in every pair."""
        a, b = self.place[a], self.place[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return out


def lyndon_lengths(leaves: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at every place: up to the next smaller suffix."""
    rank = np.empty(len(leaves), np.int64)
    rank[leaves] = np.arange(len(leaves))
    rank, out, open_places = rank.tolist(), np.zeros(len(leaves) - 1, np.int64), []
    for i, own in enumerate(rank):
        while open_places and rank[open_places[-1]] > own:
            j = open_places.pop()
            out[j] = i - j
        open_places.append(i)
    return out


def runs_in(symbols: np.ndarray, least: int = MIN_LENGTH) -> np.ndarray:
    """All runs of ``least`` symbols or more: rows of start, length and period, by start and period."""
    n = len(symbols)
    if n < max(least, 2):
        return np.zeros((0, 3), np.int64)
    _, symbols = np.unique(symbols, return_inverse=True)
    symbols = (symbols + 1).tolist()
    tree = SuffixTree(symbols)
    rising = tree.tour()
    right, left = Extensions(*rising), Extensions(*SuffixTree(symbols[::-1]).tour())
    found = []
    for leaves in (rising[0], tree.tour(falling=True)[0]):
        period = lyndon_lengths(leaves)
        at = np.arange(n)
        after = right(at, at + period)
        # Place i - 1 is n - i in the reversed text, whose end stands for the place before the text.
        before = left(n - at, n - at - period)
        found.append(np.column_stack([at - before, before + period + after, period]))
    found = np.concatenate(found)
    found = found[found[:, 1] >= np.maximum(least, 2 * found[:, 2])]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repeated_stretches(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """text, begin and end of the stretches covered by sequences of ``PROBE`` words that the text has twice."""
    hashes, texts = runs_of(words, bounds, PROBE)
    size = np.diff(bounds)
    long = size[texts] >= PROBE
    hashes, texts = hashes[long], texts[long]
    own = mix(hashes ^ mix(texts.astype(np.uint64)))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own) + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    # Sequence k of a text of n words has n - PROBE + 1 siblings, so word numbers follow from the texts before.
    starts = np.cumsum(np.maximum(size - PROBE + 1, 0)) - np.maximum(size - PROBE + 1, 0)
    at = np.flatnonzero(twice[:-1])
    first, text = at - starts[texts[at]], texts[at]
    if not len(at):
        return
    cut = np.flatnonzero((np.diff(text) > 0) | (np.diff(first) > PROBE)) + 1
    for a, b in zip([0, *cut], [*(cut - 1), len(at) - 1], strict=True):
        yield int(text[a]), int(first[a]), int(first[b]) + PROBE


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed of every text.

    runs lists start (number of the first word, from 0), length and period of
    all runs of ``MIN_LENGTH`` words or more, by start and period. collapsed is the
    text without the words that only repeat a run's first period, its words joined by
    one blank. Words are separated by white space of ASCII. Null and empty texts have no runs and
    an empty collapsed text. Rows are kept one by one, repeated ones too; other
    columns are ignored. A tree takes about 500 bytes for each word of a repeated stretch.
    """
    runs_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _SLICE):
                batch = whole.slice(at, _SLICE)
                words, bounds = word_hashes(*text_bytes(batch.column(1)), byte_map(lower=False))
                runs: list[list] = [[] for _ in range(len(batch))]
                for text, begin, end in repeated_stretches(words, bounds):
                    if end - begin >= MIN_LENGTH:
                        own = runs_in(words[bounds[text] + begin : bounds[text] + end])
                        runs[text] += [(start + begin, length, period) for start, length, period in own.tolist()]
                texts = [collapse((t or b"").split(), r) for t, r in zip(batch.column(1).cast(pa.binary()).to_pylist(), runs, strict=True)]
                listed = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(listed, runs_type), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def describe_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest, and digests of all runs and of the collapsed text.

    Of several longest runs it names the one that starts first, then the one with
    the smaller period. exponent_milli is a thousand times its length over its
    period, rounded down. Without runs these columns are null.
    """

    def first(name: str) -> Column:
        return F.get(longest, F.lit(0))[name]

    longest = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[first(c).alias(c) for c in ("start", "length", "period")],
        F.floor(first("length") * 1000 / first("period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
