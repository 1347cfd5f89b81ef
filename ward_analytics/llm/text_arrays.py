"""Texts of an Arrow batch as one byte array, and hashes of their words.

Operators that look at every word of a corpus work on whole batches: the UTF-8
bytes of all texts lie in one array, and words are found and hashed with a few
array operations instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
_SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS = {n: _powers(n, _SLICE) for n in (_BASE, _BASE_INVERSE)}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _BASE + np.uint64(salt))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins and ends; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def byte_map(separators: bytes = SPACES, lower: bool = True) -> np.ndarray:
    """Table from byte to byte: separators become 0, ASCII capitals small letters.

    A zero byte of the text becomes 255, which UTF-8 never uses.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


def word_hashes(raw: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of every text, in order, and the first word of each text.

    A word is a longest run of bytes that ``table`` does not map to 0. The
    second result has one entry more than there are texts.
    """
    found, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, part, cuts in _slices(raw, bounds, table):
        inside = part != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[cuts] = inside[cuts]
        at = np.flatnonzero(first)
        if not len(at):
            continue
        power, inverse = (_POWERS[b] if len(part) <= _SLICE else _powers(b, len(part)) for b in (_BASE, _BASE_INVERSE))
        sums = np.add.reduceat(part * power[: len(part)], at)
        found.append(mix(sums * inverse[at]))
        begins.append(at + start)
    begins = np.concatenate(begins)
    return np.concatenate(found), np.searchsorted(begins, bounds)


def _slices(raw: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The mapped bytes in pieces that end between words, with the text starts in each."""
    start = 0
    while start < len(raw):
        size = _SLICE
        while True:
            part = table[raw[start : start + size]]
            if start + size >= len(raw):
                break
            spaces = np.flatnonzero(part[-_SLICE // 8 :] == 0)
            if len(spaces):
                part = part[: len(part) - len(part[-_SLICE // 8 :]) + spaces[-1] + 1]
                break
            size *= 2
        inner = bounds[np.searchsorted(bounds, start) : np.searchsorted(bounds, start + len(part))]
        yield start, part, inner - start
        start += len(part)


def runs_of(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and the text's index for each.

    A text of fewer words, but at least one, has one run: all of its words.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(words) >= n:
        h = np.zeros(len(words) - n + 1, np.uint64)
        for k, seed in enumerate(seeds(n)):
            h += words[k : k + len(h)] * (seed | np.uint64(1))
        whole = owner[: len(h)] == owner[n - 1 :]
        hashes, texts = mix(h[whole]), owner[: len(h)][whole]
    else:
        hashes, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < n))
    if len(short):
        odd = seeds(n) | np.uint64(1)
        own = [mix((words[bounds[t] : bounds[t + 1]] * odd[: bounds[t + 1] - bounds[t]]).sum(dtype=np.uint64, keepdims=True) + np.uint64(1)) for t in short]
        hashes, texts = np.concatenate([hashes, *own]), np.concatenate([texts, short])
        order = np.argsort(texts, kind="stable")
        hashes, texts = hashes[order], texts[order]
    return hashes, texts
