"""Bed capacity per unit as a column expression."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ward_analytics.schema import DEFAULT_BEDS, DEFAULT_CAPACITIES


def beds_column(
    unit: Column | str | int | None,
    capacities: dict[int, int] | None = None,
    default: int = DEFAULT_BEDS,
) -> Column:
    """Beds of ``unit`` (a column or a literal); unlisted units, 0 and NULL get ``default``."""
    caps = DEFAULT_CAPACITIES if capacities is None else capacities
    if unit is None or isinstance(unit, int):
        beds = default if unit is None else caps.get(int(unit), default)
        return F.lit(int(beds)).cast("int")
    key = F.col(unit) if isinstance(unit, str) else unit
    lookup = F.create_map(*chain.from_iterable((F.lit(int(k)), F.lit(int(v))) for k, v in sorted(caps.items())))
    return F.coalesce(F.try_element_at(lookup, key.cast("int")), F.lit(int(default))).cast("int")
