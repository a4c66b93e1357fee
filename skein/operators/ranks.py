"""Ranks that many rows may share.

Rows with equal values have equal ranks, so only distinct values are ordered:
one row per value, with the number of rows that hold it. The ranks are then
joined back. A value that most rows share is one row here, where a rank window
would bring all of its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.ordering import WindowSpec, ordered_window


def rank_values(df: DataFrame, value: str, group: list[str] | None = None, rank: str = "rank",
                dense: str | None = None) -> DataFrame:
    """Add the rank of ``value`` within ``group``, highest first and nulls last, and the dense rank if named.

    ``df`` is read twice, so it should be cheap to compute or stored.
    """
    keys = [*(group or []), value]
    named = {k: f"_ranked_{k}" for k in keys}
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).withColumnsRenamed(named)
    order = [F.col(named[value]).desc()]
    ranked = ordered_window(counts, [named[k] for k in group or []], order, order, [
        WindowSpec("_upto", "sum_rows", "_rows"), WindowSpec("_dense", "row_number")])
    ranks = {rank: F.col("_upto") - F.col("_rows") + 1} | ({dense: F.col("_dense")} if dense else {})
    same = [df[k].eqNullSafe(ranked[n]) for k, n in named.items()]
    return df.join(ranked, same).select(*[df[c] for c in df.columns], *[c.alias(n) for n, c in ranks.items()])
