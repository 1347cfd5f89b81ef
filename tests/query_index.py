"""Looks up a query function by its name in the plan modules."""

from __future__ import annotations

from ward_analytics.plans import admissions, crowding, extracts, pivots, reports, stays, trends

MODULES = (reports, stays, admissions, trends, crowding, extracts, pivots)


def query_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise KeyError(name)
