"""Text helpers for display names and name grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(surname: Column | str, given_name: Column | str) -> Column:
    """``surname, given name`` with outer spaces removed; NULL if either part is NULL."""
    return F.concat(F.trim(_col(surname)), F.lit(", "), F.trim(_col(given_name)))


def rtrim_spaces(text: Column | str) -> Column:
    """Text with trailing spaces removed (how the insurer report compares names)."""
    return F.rtrim(_col(text))


def normalized_name(text: Column | str) -> Column:
    """Outer spaces removed, inner runs of spaces made one, lower-cased; accents kept."""
    return F.lower(F.regexp_replace(F.trim(_col(text)), " {2,}", " "))


def clean_code(text: Column | str) -> Column:
    """A code or bed letter as it compares: outer spaces removed, upper-cased."""
    return F.upper(F.trim(_col(text)))


def dictionary_form(text: Column | str) -> Column:
    """Text that compares by Spanish dictionary rules: case, accents and trailing spaces are
    ignored, but ñ is a letter of its own. Composed and decomposed letters are equal."""
    return F.collate(_col(text), "es_CI_AI_RTRIM")
