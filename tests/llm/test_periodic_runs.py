"""Periodic runs against a plain search by definition, on made-up words."""

from __future__ import annotations

import random

import numpy as np

from ward_analytics.llm import periodic_runs


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """All runs by definition: every period, every longest stretch that has it and no smaller one."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            own = words[start:end]
            smaller = any(all(x == y for x, y in zip(own, own[p:], strict=False)) for p in range(1, period))
            if end - start >= max(least, 2 * period) and not smaller:
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for k in range(600):
        letters, n = rng.choice([1, 2, 3, 4]), rng.randint(0, 50)
        words = [rng.randint(1, letters) for _ in range(n)]
        if k % 3 == 0 and n > 3:
            period = rng.randint(1, n // 2)
            words = [words[i % period] if rng.random() < 0.97 else 9 for i in range(n)]
        for least in (2, periodic_runs.MIN_LENGTH):
            assert list(map(tuple, periodic_runs.runs_in(np.array(words, np.int64), least).tolist())) == plain_runs(words, least)


def test_texts_lose_the_repeats_of_their_runs(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "a " * 11, "a\x00b " * 12, "x " + "a b c\n" * 4 + "a y", "long " * 3000]
    for _ in range(40):
        period = rng.randint(1, 12)
        loop = [rng.choice("abcdefgh") for _ in range(period)]
        texts.append(" ".join([*rng.choices("xyzuvw", k=rng.randint(0, 20)), *(loop * 5)[: rng.randint(1, 5 * period)], *rng.choices("xyzabc", k=20)]))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], "again")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.find_runs(table).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words, periodic_runs.MIN_LENGTH) if len(words) < 1000 else [(0, 3000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    described = {r.doc_id: r for r in periodic_runs.describe_runs(table).collect()}
    assert (described[5].n_runs, described[5].start, described[5].length, described[5].period, described[5].exponent_milli) == (1, 1, 13, 3, 4333)
    assert described[0].n_runs == 0 and described[0].start is None
    assert periodic_runs.describe_runs(table.limit(0)).count() == 0
