"""Repeated lines, short benchmark items and the order of anchors, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from ward_analytics.llm import line_winnowing, spaced_seeds, syncmers

SCHEMA = "doc_id long, text string"


def later_repeats(texts: list[str], least: int) -> dict[int, list[str]]:
    """The lines that stay when every run of lines with ``least`` words is compared with all earlier ones.

    Blank lines within a repeated run go with it.
    """
    seen, gone = {}, {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        lines = [(at, line.strip()) for at, line in enumerate(text.split("\n")) if line.strip()]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split()) for line in run) >= least:
                    first, last = lines[a][0], lines[b - 1][0]
                    doc, _, end = original = seen.setdefault(run, (i, first, last))
                    if original != (i, first, last):
                        gone[i] |= set(range(max(first, end + 1) if doc == i else first, last + 1))
    return {i: [line for at, line in enumerate(text.split("\n")) if at not in gone[i]] for i, text in enumerate(texts)}


@pytest.mark.parametrize("seed", range(3))
def test_repeated_lines_equal_comparing_all_runs(spark, seed):
    rng = random.Random(seed)
    lines = [" ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(rng.randint(1, 9))) for _ in range(25)] + [""]
    passages = [[rng.choice(lines) for _ in range(rng.randint(2, 7))] for _ in range(12)]
    texts = ["\n".join(line for _ in range(rng.randint(1, 4)) for line in rng.choice([*passages, [rng.choice(lines)]])) for _ in range(40)]
    out = line_winnowing.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA), min_words=12).collect()
    assert {r.doc_id: r.text for r in out} == {i: "\n".join(kept) for i, kept in later_repeats(texts, 12).items()}


def test_short_benchmark_items_are_found_whole(spark):
    items = {"q1": "who wrote the iliad", "q2": "yes", "q3": "name the longest river of the whole wide world", "q4": "", "q5": "..."}
    texts = [
        "Quiz. Who wrote the Iliad? Nobody knows.", "who wrote the odyssey", "yes and no",
        "please name the longest river of the entire wide world now", "nothing to see", None, "",
    ]
    docs, benchmark = spark.createDataFrame(list(enumerate(texts)), SCHEMA), spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_equal) for r in spaced_seeds.find_passages(docs, benchmark).collect()}
    assert found.keys() == {(0, "q1"), (2, "q2"), (3, "q3")} and found[0, "q1"] == (1, 4)
    assert {r.doc_id for r in spaced_seeds.drop_leaked(docs, benchmark).collect()} == {1, 2, 4, 5, 6}


def test_likeness_follows_the_order_of_passages():
    rng = random.Random(4)
    parts = ["".join(rng.choice("abcdefgh ") for _ in range(900)) for _ in range(4)]
    one, moved, other = ("".join(parts[i] for i in order) for order in ((0, 1, 2, 3), (3, 2, 1, 0), (0, 1, 2)))
    prints = [syncmers.as_text(*syncmers.slots(t)) for t in (one, moved, other, one)]
    assert syncmers.likeness(prints[0], prints[3]) == 1
    assert syncmers.likeness(prints[0], prints[2]) > 0.7 > 0.6 > syncmers.likeness(prints[0], prints[1]) > 0.2
    assert syncmers.in_order(syncmers.np.array([5, 1, 2, 9, 3])) == 3
