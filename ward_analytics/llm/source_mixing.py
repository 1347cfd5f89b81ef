"""Mixes sources of text in wanted proportions by repeating or thinning their documents.

The sources share as many words as all documents hold, each by its weight. No
source is stretched beyond ``cap`` times its own words; what it leaves over goes
to the others by weight. A source's target over its size is how often each of
its documents should occur: that many whole copies, and one more by a draw with
the fraction as its chance. Draws are hashes of the document, so a rerun takes
the same copies.

A few very long documents can carry a source away from its target. Therefore
``DRAWS`` sets of draws are tried for every source, and the one that ends
nearest its target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ward_analytics.sources.storage import job_dir

DRAWS = 32


def count_words(text: Column) -> Column:
    """Number of words, which any white space of ASCII separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0)).cast("long")


def number_sources(sources: DataFrame) -> DataFrame:
    """``sources`` with ``place``, from 0, by the code points of their names, null last.

    There may be as many sources as web hosts, so ranges of names are numbered
    side by side and only the size of each range is added up in one place.
    """
    ordered = sources.withColumn("unnamed", F.col("source").isNull()).repartitionByRange("unnamed", "source")
    ordered = ordered.withColumn("range", F.spark_partition_id()).checkpoint()
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ordered.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy("unnamed", "source"))
    return ordered.withColumn("own", within).join(starts, "range").select(*sources.columns, (F.col("start") + F.col("own") - 1).alias("place"))


def with_targets(sources: DataFrame, cap: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, in words.

    Uncapped sources get their weight times one level that all share. Each round
    raises the level by what the sources now at their cap leave over, until no
    further source reaches its cap.
    """
    limit = F.col("source_size") * float(cap)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        taken, weight, now = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)), F.count_if(full)
        ).first()
        if now == capped or not weight:
            break
        level, capped = max(level, (total - taken) / float(weight)), now
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source, identity and size (its number of words) of every document, stored so that texts are read once."""
    folder = job_dir(docs.sparkSession, "document-sizes")
    docs.select("doc_id", "source", _identity().alias("identity"), count_words(F.col("text")).alias("size")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _identity() -> Column:
    return F.xxhash64("doc_id", "text")


def plan_sources(sizes: DataFrame, weight: Column, cap: float = 3.0) -> DataFrame:
    """name, source_size, target, rate and draws (the set of draws to use) of every source of ``measure``.

    ``weight`` is a positive number worked out from source, place (its number by
    name, from 0) and source_size.
    """
    spark, folder = sizes.sparkSession, job_dir(sizes.sparkSession, "source-mix")
    sources = number_sources(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = with_targets(sources.withColumn("weight", weight).checkpoint(), cap)
    targets.select(F.col("source").alias("name"), "source_size", "target", rate.alias("rate")).write.parquet(f"{folder}/targets")
    # One row for each document and set of draws, summed up in every task before it is shuffled.
    draws = F.explode(F.sequence(F.lit(0), F.lit(DRAWS - 1))).alias("draws")
    rated = with_source(sizes, spark.read.parquet(f"{folder}/targets")).select("*", draws)
    own = ["name", "source_size", "target", "rate"]
    taken = F.sum(F.col("size") * copies_of("identity"))
    tried = rated.groupBy(*own, "draws").agg(F.abs(taken - F.col("target")).alias("missed"))
    tried.groupBy(*own).agg(F.min(F.struct("missed", "draws"))["draws"].alias("draws")).write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def with_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    return docs.join(plan, F.col("source").eqNullSafe(F.col("name")))


def copies_of(identity: str) -> Column:
    """How often a document is taken: rate's whole part, and once more if its draw falls below the rest."""
    draw = F.pmod(F.xxhash64(identity, "draws"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)


def count_copies(docs: DataFrame, weight: Column, cap: float = 3.0) -> DataFrame:
    """doc_id, size, source_size, target and copies: how often the mix takes each document.

    ``docs`` has doc_id, text and source. A null text has no words. Null is a
    source of its own. A source without words has a target of 0, and no copies.
    Rows that are repeated with doc_id and text are drawn together.
    """
    sizes = measure(docs)
    return with_source(sizes, plan_sources(sizes, weight, cap)).select("doc_id", "size", "source_size", "target", copies_of("identity").alias("copies"))


def mix_sources(docs: DataFrame, weight: Column, cap: float = 3.0) -> DataFrame:
    """The mixed corpus: every document as often as ``count_copies`` says, with its own columns, whatever their names."""
    plan = plan_sources(measure(docs), weight, cap)
    planned = with_source(docs.select("source", _identity().alias("identity"), F.expr("struct(*)").alias("document")), plan)
    copies = F.sequence(F.lit(1), copies_of("identity").cast("int"))
    return planned.where(copies_of("identity") > 0).select("document", F.explode(copies)).select("document.*")
