"""The named queries. Each is a function of ``(spark, source)`` with keyword parameters
that default to the hospital's standard reporting choices."""
