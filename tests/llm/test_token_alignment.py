"""Token alignment against a plain comparison of byte ranges. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ward_analytics.llm import frequency, token_alignment

TEXTS = [
    None, "", " ", "x", "Two  blanks\n\nand lines ", "naïve 漢字 😀 don't", "<|endoftext|> is text", "<s> </s> <unk>", "a ▁ b", "a\x00b", "ab" * 3000,
    *(" ".join(random.Random(k).choices(["reading", "unreadable", "Re-read", "1984", "the", "token,"], k=30)) for k in range(12)), "the the", "the the",
]


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def plain(texts: list, a: Tokenizer, b: SentencePieceProcessor) -> list[tuple]:
    """Numbers and links of every text, each pair of tokens compared."""
    rows, counts = [], Counter()
    for text in texts:
        spelled = f" {text}".encode()
        found = a.encode(f" {text}", add_special_tokens=False)
        # Characters have one or more tokens; what a byte-level token stands for is read from its visible form.
        own_b = b.encode(text or "")
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in own_b]
        if not text or b"".join(bytes_b) != spelled:
            rows.append((0, 0, [], ""))
            continue
        places_a, places_b = ranges([b"." * len(t) for t in found.tokens]), ranges(bytes_b)
        links = [(i, j) for i, x in zip(found.ids, places_a, strict=True) for j, y in zip(own_b, places_b, strict=True) if x[0] < y[1] and y[0] < x[1]] if len(text) < 2000 else None
        shared = sorted({e for _, e in places_a} & {e for _, e in places_b})
        groups = []
        for start, end in zip([0, *shared], shared, strict=False):
            sides = [[i for i, (x, y) in zip(ids, places, strict=True) if start <= x and y <= end] for ids, places in ((found.ids, places_a), (own_b, places_b))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
        counts.update(links or [])
        rows.append((len(found.ids), len(own_b), links, ";".join(groups)))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, links, groups, counts, best) for n_a, n_b, links, groups in rows]


@pytest.mark.parametrize("room", [frequency.FREQUENT, 5])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, room):
    monkeypatch.setattr(token_alignment, "frequent_from", lambda table, column: frequency.frequent_from(table, column, room))
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    texts = [t for t in TEXTS if len(t or "") < 2000]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    out = {r.doc_id: r for r in token_alignment.measure_alignment(table, *files).collect()}
    for i, (n_a, n_b, links, groups, counts, best) in enumerate(plain(texts, a, b)):
        r = out[i]
        assert (r.n_a, r.n_b, r.n_groups) == (n_a, n_b, groups.count(";") + 1 if groups else 0)
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        assert r.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")


def test_long_and_missing_texts(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    out = {r.doc_id: r for r in token_alignment.measure_alignment(table, *files).collect()}
    assert len(out) == len(TEXTS) and out[10].n_links >= max(out[10].n_a, out[10].n_b) > 1000
    assert token_alignment.measure_alignment(table.limit(0), *files).count() == 0
