"""Byte-level token ids with the tokenizers library, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import cache
from itertools import count, islice

import numpy as np

MAX_CACHED = 1_000_000
_CHARACTERS = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))


def _listed(kind: str) -> str:
    """The 16-bit characters of a class as a set of ranges, in which Python finds a character by one look-up."""
    return "[" + "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in re.findall(f"(?:{kind})+", _CHARACTERS)) + "]"


#: Words as the tokenizer cuts them, for texts in which Python's character classes agree with its own.
_WORDS = re.compile(
    rf" ?{_listed(r'[^\W\d_]')}+|'(?:[stmd]|re|ve|ll)| ?{_listed(r'\d')}+| ?{_listed(r'[^\s\w]|_')}+|\s+(?!\S)|\s+"
).findall


class WordEncoder:
    """Encodes texts as the library does, from the ids of their words.

    A byte-level tokenizer never merges across the words of its split pattern,
    so a text's ids are those of its words. Texts with characters that Python
    classes differently go to the library whole, and so do those with one of its
    special tokens, unless ``special`` is false, which makes them ordinary text.
    """

    def __init__(self, path: str, special: bool = True) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.of_words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = self.of_words.encode_special_tokens = not special
        # Words are cut already.
        self.of_words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if special]
        self._forget()
        # A token is written with one character for each of its bytes.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = [len(token) for token in vocabulary]
        odd = "".join(c for c in _CHARACTERS if c.isalnum() and not c.isalpha() and not c.isdecimal())
        # Two patterns, as one that reaches beyond 16-bit characters is searched a hundred times more slowly.
        self.odd, self.rare = re.compile(f"[\x1c-\x1f{re.escape(odd)}]").search, re.compile("[\U00010000-\U0010ffff]").search

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.numbers) > MAX_CACHED:
            self._forget()
        known = len(self.numbers)
        # A word that has no number yet gets the next one here.
        words = [None if self._is_odd(t) else np.fromiter(map(self.numbers.__getitem__, _WORDS(t)), np.int64) for t in texts]
        self._learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        numbers = np.concatenate([np.zeros(0, np.int64), *(w for w in words if w is not None)])
        size = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[numbers] - ends[:-1], size)]
        out, at = [], 0
        for text, own in zip(texts, words, strict=True):
            if own is None:
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
            else:
                out.append(ids[ends[at] : ends[at + len(own)]])
                at += len(own)
        return out

    def _is_odd(self, text: str) -> bool:
        return bool(any(s in text for s in self.special) or not text.isascii() and self.rare(text) or self.odd(text))

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call; where each ends follows from the bytes of its ids."""
        if words:
            ids = np.array(self.of_words.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
            ends = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
            self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, ends + self.ends[-1]])


@cache
def encoder_of(path: str, special: bool = True) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words are encoded once."""
    return WordEncoder(path, special)
