"""``lead`` over ordered groups that stays parallel when one group is huge.

The ordinary way (a window partitioned by the group key) places each group in
one task. That is right for almost every key, but a single key holding a large
share of all rows would then be sorted and scanned by one task. Groups above
``hot_key_rows`` rows therefore take another path: their rows are
range-partitioned on (key, order), so one hot group is cut into ordered chunks
spread over many tasks; ``lead`` runs inside each chunk, and the last row of
each chunk takes the values of the first row of the next chunk of its group.
Finding hot keys is one partial-then-final count per key (on a sample of
stored tables); when none exists the plan is the ordinary window alone.

Running aggregates (positions, running maxima, suffix minima) split the same
way: each chunk computes its part with an ordinary window, and
``carry_across_chunks`` adds what the chunks before (or after) contribute.
That carry table has one row per (hot key, chunk), so it is bounded by the
number of hot keys plus the number of chunks, never by the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups larger than this many rows are split across tasks.
DEFAULT_HOT_KEY_ROWS = 2_000_000

# A task sorts about so many rows of a stored table; larger tables are dealt to more tasks.
ROWS_PER_TASK = 250_000

CHUNK = "_chunk"

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}
_SPANS = {
    "before": (Window.unboundedPreceding, -1),
    "after": (1, Window.unboundedFollowing),
    "all": (Window.unboundedPreceding, Window.unboundedFollowing),
}


@dataclass(frozen=True)
class Carry:
    """``agg`` ("max", "min" or "sum") of ``value`` over the chunks ``over`` ("before",
    "after" or "all") the current chunk of the same key, named ``name``."""

    name: str
    agg: str
    value: Column
    over: str


# A key at the hot threshold is expected to leave this many rows in the sample
# used to find hot keys in stored tables.
HOT_KEY_SAMPLE_ROWS = 4000
HOT_KEY_SAMPLE_SEED = 20240501


def hot_keys(df: DataFrame, key: str, hot_key_rows: int, sampled: bool = False) -> DataFrame:
    """The keys holding more than ``hot_key_rows`` rows (one partial count per task, then a final one).

    With ``sampled``, keys are counted in a fixed-seed Bernoulli sample that a
    key at the threshold is expected to leave ``HOT_KEY_SAMPLE_ROWS`` rows in,
    and a key is hot when it leaves more than half that; a key at the
    threshold then misses by over thirty standard deviations. The sample keeps
    the count's shuffle to a few thousand rows per hot key instead of one row
    per key per task. Sample only a frame whose rows are cheap to read, such as
    a table scan; ``split_hot`` fetches the result once, so both sides of a
    split always see the same keys.
    """
    fraction = min(1.0, HOT_KEY_SAMPLE_ROWS / hot_key_rows) if sampled else 1.0
    rows = df.select(key)
    bar = hot_key_rows
    if fraction < 1.0:
        rows = rows.sample(fraction=fraction, seed=HOT_KEY_SAMPLE_SEED)
        bar = hot_key_rows * fraction / 2
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > bar).select(key)


def split_hot(
    df: DataFrame, key: str, hot_key_rows: int, counted: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """(rows of ordinary keys, rows of hot keys, or None when no key is hot).

    Without ``counted``, ``df``'s own keys are counted exactly. ``counted`` is a
    table scan with at least as many rows per key as ``df`` (such as the
    stored extract before copies are dropped); its keys are counted on a
    sample. Either way the split path is right for every key, so counting only
    decides which keys run in parallel, never what they return.

    The hot keys are fetched once (at most the counted rows divided by
    ``hot_key_rows`` of them), so both sides of the split see the same set and
    a query without hot keys keeps its plain plan.
    """
    if counted is None:
        hot = hot_keys(df, key, hot_key_rows)
    else:
        hot = hot_keys(counted, key, hot_key_rows, sampled=True)
    found = [r[0] for r in hot.collect()]
    if not found:
        return df, None
    listed = F.broadcast(df.sparkSession.createDataFrame([(k,) for k in found], df.select(key).schema))
    return df.join(listed, key, "left_anti"), df.join(listed, key, "left_semi")


def range_chunks(df: DataFrame, key: str, order: list[str], chunks: int | None = None) -> DataFrame:
    """Range-partitions on (key, order) and numbers each partition in ``_chunk``: every key's
    rows fill consecutive chunks in order, and equal (key, order) values share a chunk.

    The numbered rows are checkpointed to the shared checkpoint folder. Range
    bounds come from a sample drawn anew by each evaluation of a range
    exchange, so the rows and the per-chunk summaries built from them must read
    one stored copy for their chunk numbers to agree.
    """
    from ward_analytics.sources.storage import work_dir

    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(chunks, key, *order) if chunks else df.repartitionByRange(key, *order)
    return ranged.withColumn(CHUNK, F.spark_partition_id()).checkpoint(eager=True)


def chunk_window(key: str, order: list[str]) -> Window:
    """The ordered window within one chunk of one key."""
    return Window.partitionBy(key, CHUNK).orderBy(*_orders(order))


def carry_across_chunks(chunked: DataFrame, key: str, carries: list[Carry]) -> DataFrame:
    """One row per (key, chunk) with each carry's aggregate over the other chunks it names.

    Each chunk is reduced to one row first, so the ordered window that follows
    runs over chunk summaries only."""
    per_chunk = chunked.groupBy(key, CHUNK).agg(*[_AGGS[c.agg](c.value).alias(c.name) for c in carries])
    by_chunk = Window.partitionBy(key).orderBy(CHUNK)
    return per_chunk.select(
        key,
        CHUNK,
        *[_AGGS[c.agg](c.name).over(by_chunk.rowsBetween(*_SPANS[c.over])).alias(c.name) for c in carries],
    )


def _orders(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _plain_lead(
    df: DataFrame, key: str, order: list[str], columns: list[str], names: list[str], position: str | None, within: str | None = None
) -> DataFrame:
    w = Window.partitionBy(*([within] if within else []), key).orderBy(*_orders(order))
    extra = [F.row_number().over(w).alias(position)] if position else []
    return df.select("*", *[F.lead(c).over(w).alias(n) for c, n in zip(columns, names)], *extra)


def _split_lead(
    df: DataFrame,
    key: str,
    order: list[str],
    columns: list[str],
    names: list[str],
    position: str | None,
    chunks: int | None,
) -> DataFrame:
    base = df.columns
    ranged = range_chunks(df, key, order, chunks)
    in_chunk = chunk_window(key, order)
    inner = ranged.select(
        "*",
        *[F.lead(c).over(in_chunk).alias(f"_in_{n}") for c, n in zip(columns, names)],
        F.lead(F.lit(True)).over(in_chunk).isNull().alias("_chunk_last"),
        F.row_number().over(in_chunk).alias("_chunk_pos"),
    )
    heads = inner.filter(F.col("_chunk_pos") == 1).select(key, CHUNK, *[F.col(c).alias(f"_head_{c}") for c in columns])
    by_chunk = Window.partitionBy(key).orderBy(CHUNK)
    following = heads.select(
        key,
        CHUNK,
        *[F.lead(f"_head_{c}").over(by_chunk).alias(f"_after_{n}") for c, n in zip(columns, names)],
    )
    joined = inner.join(following, [key, CHUNK], "left")
    extra = []
    if position:
        earlier = carry_across_chunks(ranged, key, [Carry("_earlier", "sum", F.lit(1), "before")])
        joined = joined.join(earlier, [key, CHUNK], "left")
        extra = [(F.col("_chunk_pos") + F.coalesce("_earlier", F.lit(0))).alias(position)]
    return joined.select(
        *base,
        *[
            F.when(F.col("_chunk_last"), F.col(f"_after_{n}")).otherwise(F.col(f"_in_{n}")).alias(n)
            for n in names
        ],
        *extra,
    )


def dealt_by_size(df: DataFrame, key: str, counted: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt by ``key`` to as many tasks as the stored table ``counted`` needs, if the session's setting is lower.

    Later steps by the same key stay in these tasks, so none of them sorts more as the table grows.
    """
    tasks = -(-counted.count() // rows_per_task)
    return df.repartition(tasks, key) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def lead_in_order(
    df: DataFrame,
    key: str,
    order: list[str],
    columns: list[str],
    names: list[str],
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunks: int | None = None,
    position: str | None = None,
    counted: DataFrame | None = None,
    within: str | None = None,
) -> DataFrame:
    """Adds ``names``: the ``columns`` of the next row of the same ``key`` in ``order``
    (ascending, NULLs first), NULL for a group's last row; with ``position``, also the
    row's 1-based place in its group under that name.

    ``hot_key_rows=None`` always uses the ordinary window; ``counted`` is passed to
    ``split_hot`` and ``dealt_by_size``. ``within`` names a column that is the same in all rows
    of a key, such as its bucket: rows are then dealt to tasks by it, ready to be stored by it.
    """
    if hot_key_rows is None:
        return _plain_lead(df, key, order, columns, names, position)
    ordinary, hot = split_hot(df, key, hot_key_rows, counted)
    if within:
        ordinary = ordinary.repartition(within)
    elif counted is not None:
        ordinary = dealt_by_size(ordinary, key, counted)
    if hot is None:
        return _plain_lead(ordinary, key, order, columns, names, position, within)
    return _plain_lead(ordinary, key, order, columns, names, position, within).unionByName(
        _split_lead(hot, key, order, columns, names, position, chunks)
    )
