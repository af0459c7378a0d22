"""Backtest imputation methods against known numeric values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.names import named
from lakeladder.operators.audit import union_with_label
from lakeladder.operators.fill import Fill
from lakeladder.operators.learned import is_held_out


def backtest_fills(
    df: DataFrame, fills: Mapping[str, Fill], id_col: str, seed: int = 0
) -> DataFrame:
    """Measure each fill's absolute error on the same 20% holdout of the known values.

    Returns one row per ``method`` with ``hidden_count`` (values held out), ``filled_count``
    (held-out values imputed), and the ``mean_error`` and approximate ``median_error`` of the
    imputed values.
    """

    def evaluate_fill(fill: Fill) -> DataFrame:
        value = named(fill.column)
        held_out = is_held_out(named(id_col), seed=seed)
        masked_df = df.withColumns(
            {"_truth": F.when(held_out, value), fill.column: F.when(~held_out, value)}
        )
        error = F.abs(value.cast("double") - F.col("_truth"))
        return fill(masked_df).agg(
            F.count("_truth").alias("hidden_count"),
            F.count(error).alias("filled_count"),
            F.avg(error).alias("mean_error"),
            F.percentile_approx(error, 0.5).alias("median_error"),
        )

    return union_with_label(
        {method: evaluate_fill(fill) for method, fill in fills.items()}, "method"
    )
