"""Hospital admission and bed-occupancy analytics on Spark DataFrames.

The package turns a hospital's raw extract (admissions, bed transfers, discharge
summaries and their reference tables) into the hospital's standard reports:
discharge counts, admissions per insurer and the bed-occupancy report, plus the
data-quality, trend, streaming and modelling jobs built on the same stays.

Layout:

* ``schema``     declared table schemas, the still-admitted sentinel, periods, capacities
* ``sources``    reading tables by path or catalog name, writing results
* ``functions``  column expressions: time-of-day parsing, instants, hour counts, names
* ``operators``  DataFrame-to-DataFrame steps: segments, clipping, enrichment, aggregates
* ``plans``      the named queries, each a function of ``(spark, source)``
* ``streaming``  incremental versions that keep stored tables current
"""

from ward_analytics.schema import OPEN_DATE, Period

__all__ = ["OPEN_DATE", "Period"]
