"""Which tokens of two tokenizers stand for the same parts of a text.

Both tokenizers encode the whole text: a byte-level one (A) and a SentencePiece
model (B). Wherever tokens of both end at the same byte and the next ones begin
with a blank, the text is cut into windows, most of them a word. A window's
alignment depends on its token ids alone, so it is worked out once and
remembered. Inside a window, places where tokens of both end cut it into groups,
and tokens that share bytes are linked.

How often two ids are linked in the whole corpus tells chance links from the
usual counterpart. The most frequent pairs are sent to all tasks, up to
``frequency.FREQUENT``; the others are joined.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ward_analytics.llm.frequency import frequent_from
from ward_analytics.sources.storage import job_dir

MAX_REMEMBERED = 400_000
_SLICE = 500
_B = np.uint32(1 << 31)


class Vocabulary:
    """The bytes of every token id, and which begin with a blank."""

    def __init__(self, table: list[bytes]) -> None:
        self.size = np.array([len(t) for t in table])
        self.blank = np.array([t[:1] == b" " for t in table])
        self.begin, self.flat = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(table), np.uint8)

    def spell(self, texts: list[np.ndarray]) -> list[bytes]:
        """What the ids of each text stand for."""
        ids = np.concatenate(texts)
        size = self.size[ids]
        ends = np.cumsum(size)
        data = self.flat[np.arange(size.sum()) + np.repeat(self.begin[ids] - ends + size, size)].tobytes()
        ends = np.concatenate([[0], ends])[np.cumsum([0, *map(len, texts)])].tolist()
        return [data[i:j] for i, j in zip(ends, ends[1:], strict=False)]


class ByteEncoder:
    """A byte-level tokenizer file, read for the tiktoken library, which encodes whole texts fast.

    ``table`` has the bytes of every id. Special tokens inside a text are ordinary text.
    """

    #: How texts are cut into words before their bytes are merged.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # The file writes each byte as one visible character.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        # Earlier merges go first, so tokens are ranked by them, and ranks translated to ids.
        ranked = list(dict.fromkeys([*byte_of, *merged]))
        spelled = {token: bytes(map(byte_of.__getitem__, token)) for token in ranked}
        self.encoding = Encoding("ranked", pat_str=self.PATTERN, mergeable_ranks={spelled[t]: k for k, t in enumerate(ranked)}, special_tokens={})
        self.ids = np.array([model["vocab"][t] for t in ranked], np.uint32)
        self.table = [b""] * (max(model["vocab"].values()) + 1)
        for token in ranked:
            self.table[model["vocab"][token]] = spelled[token]

    def encode(self, text: str) -> np.ndarray:
        return self.ids[self.encoding.encode_to_numpy(text, disallowed_special=())]


class Aligner:
    """Aligns the tokens of the files ``a`` (byte-level) and ``b`` (SentencePiece)."""

    def __init__(self, a: str, b: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteEncoder(a), SentencePieceProcessor(model_file=b)
        self.words_a = Vocabulary(self.a.table)
        self.words_b = Vocabulary([piece_bytes(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())])
        # All parts of a written group: ids of A before a comma, then before a bar, then those of B before a comma or semicolon.
        n_a, n_b = len(self.words_a.size), len(self.words_b.size)
        self.parts = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)]
        self._forget()

    def _forget(self) -> None:
        self.windows: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.groups: list[str] = []
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)
        # Windows of one token each, the most frequent kind, are looked up all at once.
        self.pairs, self.pair_windows = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of tokens of each kind and the groups of every text, then text, pair of ids and number of the different links.

        Texts whose tokens don't spell them have none.
        """
        texts = [t or "" for t in texts]
        own_a, own_b = [self.a.encode(f" {t}") for t in texts], [np.array(ids, np.uint32) for ids in self.b.encode(texts, num_threads=1)]
        fits = [bool(t) and x == y == f" {t}".encode() for t, x, y in zip(texts, self.words_a.spell(own_a), self.words_b.spell(own_b), strict=True)]
        n_a, n_b = (np.array([len(ids) if fit else 0 for ids, fit in zip(own, fits, strict=True)]) for own in (own_a, own_b))
        a, b = (np.concatenate([np.zeros(0, np.uint32), *(ids for ids, fit in zip(own, fits, strict=True) if fit)]) for own in (own_a, own_b))
        windows, first = self._windows(a, b)
        # Every text begins with a blank, so it begins with a window.
        bounds = np.searchsorted(first, np.cumsum([0, *n_a])).tolist()
        written = [self.groups[w] for w in windows.tolist()]
        groups = ["".join(written[i:j])[:-1] for i, j in zip(bounds, bounds[1:], strict=False)]
        size = self.ends[windows + 1] - self.ends[windows]
        links = self.links[np.arange(size.sum()) + np.repeat(self.ends[windows] - np.cumsum(size) + size, size)]
        # Text and ids in one number, as those are sorted several times faster.
        n_ids = len(self.words_b.size)
        span = len(self.words_a.size) * n_ids
        owner = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), size)
        ordered = np.sort(owner * span + (links >> 32) * n_ids + (links & 0xFFFFFFFF))
        new = np.flatnonzero(np.diff(ordered, prepend=-1))
        owner, pair = np.divmod(ordered[new], span)
        return n_a, n_b, groups, owner, pair // n_ids << 32 | pair % n_ids, np.diff(np.append(new, len(ordered)))

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every window, and its first token of A."""
        cuts = []
        for ids, words in ((a, self.words_a), (b, self.words_b)):
            at = np.flatnonzero(words.blank[ids])
            cuts.append((at, (np.cumsum(words.size[ids]) - words.size[ids])[at]))
        (at_a, starts_a), (at_b, starts_b) = cuts
        _, shared_a, shared_b = np.intersect1d(starts_a, starts_b, assume_unique=True, return_indices=True)
        first, first_b = at_a[shared_a], at_b[shared_b]
        if len(self.windows) > MAX_REMEMBERED:
            self._forget()
        after, after_b = np.append(first[1:], len(a)), np.append(first_b[1:], len(b))
        pairs = np.where((after - first == 1) & (after_b - first_b == 1), a[first].astype(np.int64) << 32 | b[first_b], -1)
        at = np.minimum(np.searchsorted(self.pairs, pairs), max(len(self.pairs) - 1, 0))
        known = self.pairs[at] == pairs if len(self.pairs) else np.zeros(len(pairs), bool)
        numbers = np.where(known, self.pair_windows[at], -1) if len(self.pairs) else np.full(len(pairs), -1)
        rest = np.flatnonzero(~known)
        # Marked ids of B keep two windows apart whose ids follow each other alike.
        raw_a, raw_b, before = a.tobytes(), (b | _B).tobytes(), len(self.windows)
        cuts = [(4 * x[rest]).tolist() for x in (first, after, first_b, after_b)]
        # A window that has no number yet gets the next one here.
        keys = [raw_a[i:j] + raw_b[k:m] for i, j, k, m in zip(*cuts, strict=True)]
        numbers[rest] = np.fromiter(map(self.windows.__getitem__, keys), np.int64, len(keys))
        self._learn(list(islice(reversed(self.windows), len(self.windows) - before))[::-1])
        new, at = np.unique(pairs[rest], return_index=True)
        pairs, found = np.concatenate([self.pairs, new[new >= 0]]), np.concatenate([self.pair_windows, numbers[rest][at][new >= 0]])
        order = np.argsort(pairs)
        self.pairs, self.pair_windows = pairs[order], found[order]
        return numbers, first

    def _learn(self, windows: list[bytes]) -> None:
        """Align new windows, side by side as if they were one text."""
        if not windows:
            return
        ids = np.frombuffer(b"".join(windows), np.uint32)
        a, b = ids[ids < _B], ids[ids >= _B] ^ _B
        ends_a, ends_b = np.cumsum(self.words_a.size[a]), np.cumsum(self.words_b.size[b])
        # Between two neighbouring ends, of whichever kind, lies what one token of A and one of B share.
        ends = np.sort(np.concatenate([ends_a, ends_b]))
        twice = np.diff(ends, prepend=0) == 0
        ends, shared = ends[~twice], ends[twice]
        links = a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | b[np.searchsorted(ends_b, ends)]
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        # In a written group, its ids of B stand behind those of A.
        parts = np.empty(len(ids), np.int64)
        before = np.concatenate([[0], np.searchsorted(ends_b, shared, "right")])
        parts[np.arange(len(a)) + before[group_a]] = a + len(self.words_a.size) * (shared[group_a] == ends_a)
        behind = np.searchsorted(ends_a, shared, "right")
        parts[np.arange(len(b)) + behind[group_b]] = b + 2 * len(self.words_a.size) + len(self.words_b.size) * (shared[group_b] == ends_b)
        written = list(map(self.parts.__getitem__, parts.tolist()))
        cuts = np.cumsum([0, *map(len, windows)]) // 4
        self.groups += ["".join(written[i:j]) for i, j in zip(cuts.tolist(), cuts[1:].tolist(), strict=False)]
        last = np.cumsum(ids < _B)[cuts[1:] - 1] - 1
        self.links, self.ends = np.concatenate([self.links, links]), np.concatenate([self.ends, self.ends[-1] + np.searchsorted(ends, ends_a[last]) + 1])


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


@cache
def aligner_of(a: str, b: str) -> Aligner:
    """One aligner for all tasks of a Python worker, so that windows are aligned once."""
    return Aligner(a, b)


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """row, doc_id, n_a, n_b, n_groups, groups, pairs and times of every text.

    ``a`` is the file of a byte-level tokenizer, which gets the text behind a blank,
    ``b`` that of a SentencePiece model, which puts the blank there itself. groups
    holds the ids of each group as ``a1,a2|b1``, separated by semicolons. pairs are
    the different linked ids (A's times 2^32, plus B's) and times how often the
    text links them. Null and empty texts, and those that the model changes, have no
    tokens. Rows are kept one by one; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(a, b)
        for whole in batches:
            for at in range(0, len(whole), _SLICE):
                batch = whole.slice(at, _SLICE)
                n_a, n_b, groups, owner, pairs, times = aligner.align(batch.column("text").to_pylist())
                ends = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row"), batch.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                    pa.array([g.count(";") + 1 if g else 0 for g in groups], pa.int64()), pa.array(groups),
                    *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (pairs, times)),
                ], ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(aligned, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """pair, n (how often the corpus links it) and best: whether no other id of A is linked more often to its id of B."""
    one = F.explode(F.arrays_zip("pairs", "times")).alias("one")
    counts = aligned.select(one).groupBy(F.col("one.pairs").alias("pair")).agg(F.sum("one.times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def measure_alignment(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How well the tokens of two tokenizers match in every text, by what the whole corpus links.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links to the usual
    counterpart of their id of B), count_sum (corpus-wide counts of all links)
    and groups_sha256, the digest of the groups, empty without tokens.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "token-alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    align_tokens(docs, a, b).select("row", "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    count_pairs(texts).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    least = frequent_from(counts, "n")
    frequent = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    table = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = table.value
        for batch in batches:
            rows, (pairs, times) = batch.column("row").to_numpy(), (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            owner = np.repeat(np.arange(len(rows)), batch.column("pairs").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            hit = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            n_links = np.bincount(owner, times, len(rows)).astype(np.int64)
            count_sum, n_best = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            np.add.at(count_sum, owner[hit], times[hit] * n[at[hit]])
            np.add.at(n_best, owner[hit], times[hit] * best[at[hit]])
            none = np.zeros((~hit).sum(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                (rows, rows[owner[~hit]]), (np.full(len(rows), -1), pairs[~hit]), (np.zeros(len(rows), np.int64), times[~hit]),
                (n_links, none), (n_best, none), (count_sum, none),
            )], ["row", "pair", "times", "n_links", "n_best", "count_sum"])

    sums = texts.select("row", "pairs", "times").mapInArrow(summed, "row long, pair long, times long, n_links long, n_best long, count_sum long")
    by_row = sums.join(counts.where(F.col("n") < least), "pair", "left").groupBy("row").agg(
        F.sum("n_links").alias("n_links"), F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce(F.col("times") * F.col("n"), F.lit(0))).alias("count_sum"),
    )
    return texts.drop("pairs", "times").join(by_row, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
