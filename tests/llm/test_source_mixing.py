"""Mixing sources: targets worked out by hand, copies near them, odd rows. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ward_analytics.llm import source_mixing

SCHEMA = "doc_id long, text string, source string, copies string, size string"


def table(spark, sizes: dict):
    rows = [(100 * k + i, "w " * n, source, "own", "own") for k, (source, own) in enumerate(sizes.items()) for i, n in enumerate(own)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_share_what_capped_sources_leave(spark):
    # 1000 words: 500 for a are too many, as its 60 words stretch to 180. b and c share the rest 2 to 1; null comes last.
    docs = table(spark, {"b": [10] * 40, "a": [6] * 10, "c": [50] * 10, None: [40]})
    weight = F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0, 0.5))), (F.col("place") + 1).cast("int"))
    targets = {r.source_size: r.target for r in source_mixing.count_copies(docs, weight).collect()}
    assert targets == pytest.approx({60: 180, 400: 820 * 2 / 3.5, 500: 820 / 3.5, 40: 820 * 0.5 / 3.5})


def test_copies_come_near_the_targets_and_stay_equal(spark):
    docs = table(spark, {"x": [20] * 200 + [700], "y": [5] * 300, "z": [0, 0]}).repartition(3)
    counted = source_mixing.count_copies(docs, F.lit(1))
    taken = counted.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 0.03 * r.target and r.most <= 3 for r in taken)
    assert sorted(counted.collect()) == sorted(source_mixing.count_copies(docs.repartition(5), F.lit(1)).collect())
    mixed = source_mixing.mix_sources(docs, F.lit(1))
    assert mixed.columns == docs.columns
    assert mixed.count() == counted.agg(F.sum("copies")).first()[0]


def test_odd_documents(spark):
    rows = [(None, None, None, "", ""), (1, "", "a", "", ""), (2, "a\u00a0b \x00 c\n", "a", "", ""), (2, "a\u00a0b \x00 c\n", "a", "", "")]
    counted = source_mixing.count_copies(spark.createDataFrame(rows, SCHEMA), F.lit(1)).collect()
    assert sorted((r.size, r.source_size, r.target) for r in counted) == [(0, 0, 0.0), (0, 6, 6.0), (3, 6, 6.0), (3, 6, 6.0)]
    assert source_mixing.mix_sources(spark.createDataFrame([], SCHEMA), F.lit(1)).count() == 0
