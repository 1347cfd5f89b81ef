"""Encoding with a SentencePiece model, for whole batches of texts at once.

Texts are cut into words that no piece crosses. Words of equal length advance
together, one character at a time: hashes of the substrings that end there
probe the sorted piece keys, and the best way to reach each position leaves a
backpointer. The model's pieces are merged pairwise in order of their score, so
a step from one piece to the next is allowed only if merging would have left
the border between the two alone; exactly one path has only such borders, and
it is the model's own encoding.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ward_analytics.llm.text_arrays import mix

BLANK = "▁"
MAX_CACHED = 400_000
_CELLS = 1 << 20
_NEVER = np.int64(1 << 40)
_STEP = np.uint64(0x100000001B3)


class KeyTable:
    """Values by 64-bit key; a bit filter answers most keys that are absent."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, absent: int) -> None:
        order = np.argsort(keys)
        self.keys, self.values, self.absent = keys[order], values[order], absent
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(keys >> np.uint64(44)).astype(np.int64)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(keys.shape, self.absent, np.int64)
        maybe = np.flatnonzero(self.seen[(keys >> np.uint64(44)).astype(np.int64)])
        some = keys.ravel()[maybe] if keys.ndim == 1 else keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == some, self.values[at], self.absent)
        return out


def _hash(codes: np.ndarray) -> np.uint64:
    h = np.zeros(1, np.uint64)
    for c in codes:
        h = h * _STEP + np.uint64(c + 1)
    return h[0]


@dataclass
class PieceModel:
    """Pieces and merge order of a model, in the form that the search needs.

    ``pieces`` has the text of each id, ``raw`` the bytes it decodes to.
    """

    pieces: list[str]
    raw: list[bytes]
    scores: list[float]
    normal: list[bool]
    byte_ids: list[int]
    cache: dict = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a pair-merging model with byte fallback that keeps texts as they are."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize("  ﬁ a\t") != BLANK * 3 + "ﬁ" + BLANK + "a\t":
            raise ValueError(f"{path}: only models that change nothing but blanks are supported")
        ids = range(model.vocab_size())
        pieces = [model.id_to_piece(i) for i in ids]
        normal = [not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
        raw = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(BLANK, " ").encode() if normal[i] else b""
            for i, p in enumerate(pieces)
        ]
        return cls(pieces, raw, [model.get_score(i) for i in ids], normal, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("pieces", "raw", "scores", "normal", "byte_ids")} | {"cache": {}}

    def prepare(self) -> None:
        """Build the search tables: how each piece is merged, and from which parts."""
        by_text = {p: i for i, p in enumerate(self.pieces) if self.normal[i]}
        ranks = {s: r for r, s in enumerate(sorted({self.scores[i] for i in by_text.values()}, reverse=True))}
        self.by_text, self.other = by_text, len(self.pieces)
        self.rank = np.full(self.other + 1, -1, np.int64)
        self.left = np.full(self.other + 1, -1, np.int64)
        self.right = np.full(self.other + 1, -1, np.int64)
        known, pairs = [], []
        for text, i in by_text.items():
            if len(text) == 1:
                known.append(i)
                continue
            self.rank[i] = ranks[self.scores[i]]
            parts = self.merge(text, down_to=2)
            if len(parts) == 2 and parts[0] in by_text and parts[1] in by_text:
                self.left[i], self.right[i] = by_text[parts[0]], by_text[parts[1]]
                known.append(i)
                pairs.append(i)
        self.longest = max(len(self.pieces[i]) for i in known)
        self.table = KeyTable(mix(np.array([_hash(np.array([ord(c) for c in self.pieces[i]], np.uint64)) for i in known])), np.array(known), -1)
        self.pairs = KeyTable(self.pair_keys(self.left[pairs], self.right[pairs]), self.rank[pairs], int(_NEVER))
        breaks = "\n" if not any("\n" in p for p in by_text) else ""
        self.words = re.compile(f" *[^ {breaks}]+| +" + (f"|{breaks}" if breaks else "")).findall

    def merge(self, text: str, down_to: int = 1) -> list[str]:
        """Merge the characters of ``text`` pair by pair, best score first, then leftmost."""
        parts, n = list(text), len(text)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ways: list[tuple[float, int, str]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < n and (i := self.by_text.get(both := parts[k] + parts[after[k]])) is not None:
                heappush(ways, (-self.scores[i], k, both))

        for k in range(n):
            offer(k)
        left = n
        while ways and left > down_to:
            _, k, both = heappop(ways)
            other = after[k]
            if not parts[k] or other >= n or parts[k] + parts[other] != both:
                continue  # one of the two was merged since
            parts[k], parts[other], after[k] = both, "", after[other]
            if after[k] < n:
                before[after[k]] = k
            left -= 1
            offer(before[k])
            offer(k)
        return [p for p in parts if p]

    def pair_keys(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))

    def border_holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces ``a`` and ``b`` alone.

        Merges are undone from the last to the first. If the two parts that meet
        at the border could themselves be merged earlier than the merge just
        undone, the border would not have survived.
        """
        holds = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(at):
            crossed = self.pairs.find(self.pair_keys(a, b)) < limit
            holds[at[crossed]] = False
            left, right = self.rank[a], self.rank[b]
            go = ~crossed & ((left >= 0) | (right >= 0))
            at, a, b, left, right = at[go], a[go], b[go], left[go], right[go]
            undo_left = left > right
            limit = np.where(undo_left, left, right + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return holds

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length (a row each): the piece that ends at each position, and its length."""
        n, size = codes.shape
        longest = min(self.longest, size)
        found = np.full((longest + 1, size + 1, n), -1, np.int32)
        h = np.zeros((size, n), np.uint64)
        columns = codes.T.astype(np.uint64) + np.uint64(1)
        for length in range(1, longest + 1):
            h = h[: size - length + 1] * _STEP + columns[length - 1 :]
            found[length, length:] = self.table.find(mix(h).ravel()).reshape(h.shape)
        found[1, 1:][found[1, 1:] < 0] = self.other
        piece = np.full((size + 1, n), -1, np.int64)
        back = np.zeros((size + 1, n), np.int64)
        for end in range(1, size + 1):
            reach = found[1 : min(longest, end) + 1, end]
            length, word = np.nonzero(reach >= 0)
            new, old = reach[length, word].astype(np.int64), piece[end - 1 - length, word]
            allowed = (old >= 0) | (length + 1 == end)
            length, word, new, old = length[allowed], word[allowed], new[allowed], old[allowed]
            inner = np.flatnonzero(old >= 0)
            holds = np.ones(len(new), bool)
            holds[inner] = self.border_holds(old[inner], new[inner])
            np.maximum.at(back[end], word[holds], length[holds] + 1)
            piece[end] = np.where(back[end] > 0, found[back[end], end, np.arange(n)], -1)
        return piece, back

    def learn(self, words: Iterable[str]) -> None:
        """Add the encodings of new words to the cache, as bytes of 32-bit ids."""
        by_length = defaultdict(list)
        for word in words:
            if "  " in word:  # pieces for runs of blanks share one score, so only their place decides
                self.cache[word] = np.array([i for p in self.merge(word.replace(" ", BLANK)) for i in self.ids_of(p)], np.int32).tobytes()
            else:
                by_length[len(word)].append(word)
        for size, group in by_length.items():
            for begin in range(0, len(group), step := max(1, _CELLS // (size * min(size, self.longest)))):
                part = group[begin : begin + step]
                codes = np.frombuffer("".join(part).replace(" ", BLANK).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(part), size)
                piece, back = self.search(codes)
                at, rows, path = np.full(len(part), size), np.arange(len(part)), []
                while at.any():
                    path.append(np.where(at > 0, piece[at, rows], -1))
                    at = at - back[at, rows]
                ids = np.stack(path[::-1], 1).astype(np.int32)
                taken = ids >= 0
                ends = np.cumsum(4 * taken.sum(1)).tolist()
                flat = ids[taken].tobytes()
                self.cache.update(zip(part, map(flat.__getitem__, map(slice, [0, *ends], ends)), strict=True))
                for k in np.flatnonzero((ids == self.other).any(1)):
                    self.cache[part[k]] = np.array(self._with_bytes(part[k].replace(" ", BLANK), ids[k][taken[k]]), np.int32).tobytes()

    def ids_of(self, part: str) -> list[int]:
        return [self.by_text[part]] if part in self.by_text else [self.byte_ids[b] for b in part.encode()]

    def _with_bytes(self, word: str, row: np.ndarray) -> list[int]:
        out, at = [], 0
        for i in row:
            size = 1 if i == self.other else len(self.pieces[i])
            out += self.ids_of(word[at : at + size])
            at += size
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; an empty text has none."""
        if not hasattr(self, "table"):
            self.prepare()
        words = [self.words(" " + t) if t else [] for t in texts]
        new = set().union(*words) - self.cache.keys()
        if len(self.cache) + len(new) > MAX_CACHED:
            self.cache.clear()
            new = set().union(*words)
        self.learn(new)
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, w)), np.int32) for w in words]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: PieceModel, batch: int = 500) -> DataFrame:
    """doc_id, ids, n_tokens and round_trip of every row; a null text counts as empty.

    round_trip is true if decoding the ids gives the text again.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), batch):
                part = whole.slice(begin, batch)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = known.value.encode(texts)
                sizes = np.array([len(i) for i in ids], np.int32)
                flat = pa.array(np.concatenate(ids))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), flat)
                same = [known.value.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(sizes), pa.array(same)], ["doc_id", "ids", "n_tokens", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, n_tokens int, round_trip boolean")
