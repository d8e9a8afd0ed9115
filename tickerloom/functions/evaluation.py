"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filters that reference it, which
    would parse the same text once per reference. Spark does not inline generator output, and
    exploding a single-element array leaves the data unchanged.
    """
    return explode(array(value))
