"""Removal of passages that an earlier document, or an earlier part of the same one, already has.

Lines are compared by hash. Around every line lie two windows: the shortest run
of lines that ends with it, and the shortest that begins with it, of at least
``MIN_WORDS`` words. The smallest line hash of each window is selected; as
neighbouring windows mostly select the same line, few lines of a text are. Any
repeated run of that many words has such a fingerprint in common with its
original. Positions of equal fingerprints are joined, which leaves out all text
without a counterpart. From the others the match is extended both ways, over the
lines before and behind that equal those of the first occurrence. All occurrences
but the first are deleted, so whole runs go, while shorter repeats (a greeting, a
licence line) stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MIN_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete: doc_id, text_hash and the 0-based positions in ``lines``.

    Documents count in ascending doc_id; a document is known by its doc_id and
    the hash of its text, so equal rows are one document. Rows without an id or
    text take no part.
    """
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
        .where("doc_id is not null")
        .select("doc_id", "text_hash", "at", F.xxhash64(F.trim("line")).alias("hash"), F.regexp_count("line", F.lit(r"\S+")).cast("long").alias("words"))
        .where("words > 0")
        # Dealt by text once, for the removal of equal rows and for the windows.
        .repartition("doc_id", "text_hash").distinct()
    )
    text = Window.partitionBy("doc_id", "text_hash")
    counted = lines.select("*", F.sum("words").over(text.orderBy("at")).alias("upto")).select("*", (F.col("upto") - F.col("words")).alias("before"))
    ending = text.orderBy("upto").rangeBetween(1 - min_words, 0)
    beginning = text.orderBy("before").rangeBetween(0, min_words - 1)
    here = F.struct("at", "hash")

    def window_of(over, filled: Column) -> Column:
        return F.when(filled, F.collect_list(here).over(over))

    total = F.max("upto").over(text)
    windows = (
        counted.select("doc_id", "text_hash", F.array(
            window_of(ending, F.col("upto") >= min_words), window_of(beginning, total - F.col("before") >= min_words),
        ).alias("both"))
        .select("doc_id", "text_hash", F.explode(F.array_compact("both")).alias("run"))
        .select(
            "doc_id", "text_hash", F.array_min(F.transform("run", lambda x: F.struct(x["hash"], x["at"]))).alias("selected"),
            F.struct(
                F.array_min("run.at").alias("first"), F.array_max("run.at").alias("last"),
                F.xxhash64(F.transform(F.array_sort("run"), lambda x: x["hash"])).alias("content"),
            ).alias("around"),
        )
    )
    selected = windows.groupBy("doc_id", "text_hash", "selected").agg(F.collect_set("around").alias("around")).withColumn("fingerprint", F.col("selected.hash"))
    position = F.struct("doc_id", "text_hash", "selected.at")
    shared = selected.groupBy("fingerprint").agg(F.min(position).alias("a"), F.max(position).alias("b")).where("a != b").select("fingerprint")
    matches = selected.join(shared, "fingerprint").select("doc_id", "text_hash", F.inline("around"))
    place = F.struct("doc_id", "text_hash", "first", "last")
    # The lines around a fingerprint may have come first elsewhere than the fingerprint
    # itself, so each extent has an original of its own.
    originals = matches.groupBy("content").agg(F.min(place).alias("original"), F.max(place).alias("latest")).where("original != latest").drop("latest")
    copies = matches.join(originals, "content").where(place != F.col("original"))
    same_text = (F.col("doc_id") == F.col("original.doc_id")) & (F.col("text_hash") == F.col("original.text_hash"))
    begin = F.when(same_text, F.greatest("first", F.col("original.last") + 1)).otherwise(F.col("first"))
    return (
        copies.select("doc_id", "text_hash", begin.alias("begin"), "last").where("begin <= last").distinct()
        .select("doc_id", "text_hash", F.explode(F.sequence("begin", "last")).alias("at"))
        .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("lines"))
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages of ``min_words`` words or more cut out of ``text``.

    All rows and columns stay; n_lines_dropped is added, in place of a column of that name. Null and empty texts
    are unchanged, and a text that only repeats others becomes empty.
    """
    gone = repeated_lines(docs, min_words).select(F.struct("doc_id", "text_hash").alias("_of"), F.col("lines").alias("_gone"))
    lines = _lines(F.col("_row.text"))
    kept = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("_row.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    joined = docs.select(F.struct("*").alias("_row")).join(gone, (F.col("_row.doc_id") == F.col("_of.doc_id")) & (F.xxhash64("_row.text") == F.col("_of.text_hash")), "left")
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != "n_lines_dropped"],
        F.coalesce(F.array_size("_gone"), F.lit(0)).alias("n_lines_dropped"),
    )
