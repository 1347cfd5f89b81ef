"""Column expressions built only from Spark's built-in functions (JVM-side, codegen)."""

from ward_analytics.functions.timeofday import (
    hour_boundaries,
    instant,
    is_well_formed_time,
    ntz_literal,
    date_literal,
    time_of_day_seconds,
)
from ward_analytics.functions.text import display_name, rtrim_spaces
from ward_analytics.functions.capacity import beds_column

__all__ = [
    "beds_column",
    "display_name",
    "hour_boundaries",
    "instant",
    "is_well_formed_time",
    "ntz_literal",
    "date_literal",
    "rtrim_spaces",
    "time_of_day_seconds",
]
