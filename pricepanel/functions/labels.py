"""Matching of manually entered labels, ignoring case and trailing spaces.

Only comparisons with known labels are normalized. Joins, grouping and sorting use the exact text.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    translate,
    when,
)


def normalize_label(label: Column | str) -> Column:
    """Lowercase a label and trim trailing spaces."""
    return lower(rtrim(label))


def label_in(label: Column | str, *values: str) -> Column:
    """Check whether a label is one of ``values``; a null label gives null, even when negated."""
    return normalize_label(label).isin([value.rstrip(" ").lower() for value in values])


def map_labels(label: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Look up a label in ``mapping``; unmapped and null labels become ``default``."""
    cases = [when(label_in(label, old), new) for old, new in mapping.items()]
    return coalesce(*cases, lit(default))


def compact_label(label: Column | str) -> Column:
    """Lowercase a label and remove all spaces; return null if the result is empty."""
    return nullif(replace(lower(label), lit(" ")), lit(""))


def lower_and_strip_accents(text: Column | str) -> Column:
    """Lowercase text and strip Spanish accents, both precomposed and combining."""
    return regexp_replace(translate(lower(text), "áéíóúüñ", "aeiouun"), r"\p{M}", "")
