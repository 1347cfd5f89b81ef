"""Declared schemas, the still-admitted sentinel, reporting periods and bed capacities.

Every table of the hospital extract is read with one of the schemas below, never
with inference, so a missing column fails loudly and dates stay time-zone free
(``timestamp_ntz``): the session time zone can never shift a stay.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# The discharge date that marks a stay still in progress (the minimum of the source
# system's date-time type).
OPEN_DATE = dt.datetime(1753, 1, 1)

# The day the extract was taken; "now" for reports about current patients.
EXTRACT_DAY = dt.date(2025, 1, 1)

ADMISSIONS = T.StructType(
    [
        T.StructField("admission_id", T.LongType()),
        T.StructField("admission_no", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("insurer_id", T.LongType()),
        T.StructField("service_id", T.LongType()),
        T.StructField("physician_id", T.LongType()),
        T.StructField("admission_room_id", T.LongType()),
        T.StructField("admit_date", T.TimestampNTZType()),
        T.StructField("discharge_date", T.TimestampNTZType()),
        T.StructField("discharge_time", T.StringType()),
        T.StructField("current_icd10", T.StringType()),
    ]
)

TRANSFERS = T.StructType(
    [
        T.StructField("admission_id", T.LongType()),
        T.StructField("transfer_date", T.TimestampNTZType()),
        T.StructField("transfer_time", T.StringType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("bed", T.StringType()),
    ]
)

SUMMARIES = T.StructType(
    [
        T.StructField("admission_id", T.LongType()),
        T.StructField("opening_icd10", T.StringType()),
        T.StructField("opening_icd10_desc", T.StringType()),
    ]
)

PATIENTS = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("surname", T.StringType()),
        T.StructField("given_name", T.StringType()),
    ]
)

PATIENT_DOCUMENTS = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("document_type", T.StringType()),
        T.StructField("document_no", T.StringType()),
        T.StructField("birth_date", T.TimestampNTZType()),
    ]
)

INSURERS = T.StructType(
    [T.StructField("insurer_id", T.LongType()), T.StructField("insurer_name", T.StringType())]
)

SERVICES = T.StructType(
    [T.StructField("service_id", T.LongType()), T.StructField("service_name", T.StringType())]
)

PHYSICIANS = T.StructType(
    [T.StructField("physician_id", T.LongType()), T.StructField("physician_name", T.StringType())]
)

ROOMS = T.StructType(
    [
        T.StructField("room_id", T.LongType()),
        T.StructField("unit_id", T.IntegerType()),
        T.StructField("room_name", T.StringType()),
    ]
)

UNITS = T.StructType(
    [T.StructField("unit_id", T.IntegerType()), T.StructField("unit_name", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "admissions": ADMISSIONS,
    "transfers": TRANSFERS,
    "summaries": SUMMARIES,
    "patients": PATIENTS,
    "patient_documents": PATIENT_DOCUMENTS,
    "insurers": INSURERS,
    "services": SERVICES,
    "physicians": PHYSICIANS,
    "rooms": ROOMS,
    "units": UNITS,
}

# Beds per unit as configured by the hospital; any unit not listed (and the
# whole-hospital figure, unit 0) counts as 100 beds.
DEFAULT_CAPACITIES: dict[int, int] = {
    20: 14,  # newborn care
    30: 2,  # emergency observation
    50: 12,  # general ward, ground floor
    51: 14,  # general ward 1A
    53: 17,  # general ward 2A
    60: 12,  # obstetrics
    70: 8,  # surgical theatres
    90: 6,  # endoscopy
    150: 7,  # catheter lab
    180: 6,  # coronary care
    190: 10,  # adult critical care
}
DEFAULT_BEDS = 100

# The unit holding the emergency observation bay.
EMERGENCY_UNIT = 30


def beds_for(unit: int | None, capacities: dict[int, int] | None = None, default: int = DEFAULT_BEDS) -> int:
    """Beds of one unit; 0, None and unlisted units get the hospital-wide default."""
    caps = DEFAULT_CAPACITIES if capacities is None else capacities
    if unit is None:
        return default
    return caps.get(int(unit), default)


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """A reporting period of whole days, first and last day both included.

    Bounds are compared as midnight instants, exactly like the source reports:
    a stored date carrying a time of day on the last day falls outside.
    """

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))

    @classmethod
    def of(cls, start: dt.date | str, end: dt.date | str) -> "Period":
        return cls(_as_date(start), _as_date(end))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        last = calendar.monthrange(year, month)[1]
        return cls(dt.date(year, month, 1), dt.date(year, month, last))

    @property
    def start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.start, dt.time())

    @property
    def end_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.end, dt.time())

    @property
    def after_end_ts(self) -> dt.datetime:
        """Midnight of the day after the last day."""
        return self.end_ts + dt.timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def hours(self) -> int:
        """Hours from the first midnight to the midnight after the last day."""
        return 24 * self.days


def months_between(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """First days of every calendar month from ``first``'s month to ``last``'s, inclusive."""
    a, b = _as_date(first), _as_date(last)
    out = []
    y, m = a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def parse_month(value: dt.date | str) -> dt.date:
    """Accepts ``YYYY-MM`` or a date; returns the first day of that month."""
    if isinstance(value, str) and len(value) == 7:
        value = value + "-01"
    d = _as_date(value)
    return dt.date(d.year, d.month, 1)
