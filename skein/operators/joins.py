"""Group totals beside their rows, and frames ready for a self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_group_total(df: DataFrame, keys: list[str], value, out: str) -> DataFrame:
    """Add the per-group sum of ``value`` to every row.

    The sum is a partial-aggregated ``groupBy`` joined back on the keys, not a
    window, so a hot group is never gathered into one task. Adaptive execution
    sizes the totals at run time: a small table is broadcast and the rows are
    read where they are; a large one is a sort-merge join whose hot keys are
    split by skew-join handling. No extra job runs to decide.
    """
    totals = df.groupBy(*keys).agg(F.sum(value).alias(out))
    return df.join(totals, keys)


def suffix_columns(df: DataFrame, suffix: str = "Copy") -> DataFrame:
    """Rename every column with ``suffix``, so a frame can be joined to itself unambiguously."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns})
