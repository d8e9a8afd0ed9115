"""Validation that flags rows instead of dropping them: ``reason`` is null unless rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, when

from tickerloom.functions.evaluation import prevent_inlining


def with_reject_reason(df: DataFrame, **reject_rules: Column) -> DataFrame:
    """Add a ``reason`` column with the name of the first matching reject rule, or null."""
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_rules.items())
    )
    return df.withColumn("reason", prevent_inlining(reason))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated_df.filter(isnull("reason")).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(isnotnull("reason"))
