"""Which keys of a count table are frequent enough to be sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

FREQUENT = 1 << 20


def frequent_from(table: DataFrame, column: str = "every", room: int = FREQUENT) -> int:
    """The lowest value of ``column`` at which the rows from there up are at most ``room``.

    Counts are grouped by size, 16 groups to each doubling, so the list stays short.
    """
    least = 1 << 62
    size = F.floor(F.log2(F.greatest(F.col(column), F.lit(1))) * 16)
    for _, lowest, n in table.groupBy(size.alias("size")).agg(F.min(column), F.count("*")).orderBy(F.desc("size")).collect():
        room -= n
        if room < 0:
            break
        least = lowest
    return least
