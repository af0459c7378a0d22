"""Simple imputation models, trained and applied with aggregations and joins.

Each model is a table with one row per token or group, so it scales with the data. Sums use
integers, which makes predictions independent of how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.draws import uniform
from lakeladder.operators.joins import lookup_join, lookup_join_where
from lakeladder.session import materialize

_VOTE_SCALE = 10_000
_PRIOR_ROWS = 1
_SCALE = 1_000_000


def is_held_out(key: Column, test_fraction: float = 0.2, seed: int = 0) -> Column:
    """Assign a fraction of the keys to the test set; rows with equal keys get the same split."""
    return uniform([key], seed) < test_fraction


def predict_label(
    df: DataFrame,
    tokens: Column,
    label: Column,
    output_col: str,
    *,
    wanted: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with the label predicted by a weighted vote of each row's token array.

    The model is trained on rows with a non-null ``label``. Each token votes for its most frequent
    label, weighted by the square of that label's relative frequency, so a token that occurs with
    every label has little weight. Rows with no known tokens get the most common label. The
    prediction is null if there is no training data, and for rows excluded by the ``wanted``
    filter, which defaults to all rows.
    """
    wanted = F.lit(True) if wanted is None else wanted
    training_df = df.withColumn("_label", label).filter("_label IS NOT NULL")
    mode_row = (
        training_df.groupBy("_label").count().orderBy(F.desc("count"), "_label").first()
    )
    if mode_row is None:
        return df.withColumn(output_col, F.lit(None).cast("string"))

    exploded_token = F.explode(tokens).alias("token")
    top_label = F.expr("min(struct(-weight, _label))._label")
    confidence = F.max("weight") / (F.sum("weight") + _PRIOR_ROWS)
    votes_df = materialize(
        training_df.select(exploded_token, "_label")
        .groupBy("token", "_label")
        .agg(F.count("*").alias("weight"))
        .groupBy("token")
        .agg(
            top_label.alias("_label"),
            F.ceil(_VOTE_SCALE * confidence * confidence).alias("weight"),
        )
    )

    # Rows with identical tokens are scored together, which scales all their votes equally.
    text_id = F.unhex(F.md5(F.to_json(tokens)))
    tokens_df = (
        df.filter(wanted).withColumn("_text", text_id).select("_text", exploded_token)
    )
    predictions_df = (
        lookup_join(tokens_df, votes_df, "token")
        .filter("_label IS NOT NULL")
        .groupBy("_text", "_label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("_text")
        .agg(top_label.alias(output_col))
    )
    scored_df = lookup_join_where(df, wanted, predictions_df, "_text", text_id)
    return scored_df.withColumn(
        output_col, F.when(wanted, F.coalesce(output_col, F.lit(mode_row["_label"])))
    )


def predict_amount(
    df: DataFrame, factors: Sequence[Column], amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with a baseline amount multiplied by one effect per factor.

    The model is trained on rows with a non-null ``amount``, which must be positive. Each factor is
    fitted to the residuals of the previous ones, and levels with few rows are shrunk toward no
    effect. Rows are aggregated once per combination of factors, and the model is fitted to those
    aggregates.
    """
    levels = {f"_level{index}": factor for index, factor in enumerate(factors)}
    features_df = df.withColumns(levels)
    scaled_log_amount = (_SCALE * F.ln(amount)).cast("decimal(18, 0)")
    sums_df = materialize(
        features_df.filter(amount.isNotNull())
        .groupBy(*levels)
        .agg(
            F.sum(scaled_log_amount).alias("total"),
            F.count("*").cast("decimal(18, 0)").alias("size"),
        )
    )
    intercept = sums_df.selectExpr("sum(total) div sum(size)").first()[0]
    if intercept is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))

    def apply_effects(
        base_df: DataFrame, effects: Mapping[str, DataFrame]
    ) -> DataFrame:
        scored_df = base_df.withColumn("_estimate", F.lit(intercept).cast("bigint"))
        for level, effect_df in effects.items():
            scored_df = lookup_join(scored_df, effect_df, level, keys_from=base_df)
            estimate = F.col("_estimate") + F.zeroifnull("_effect")
            scored_df = scored_df.withColumn("_estimate", estimate).drop("_effect")
        return scored_df

    effects: dict[str, DataFrame] = {}
    smoothed_residual = F.expr(
        f"sum(total - size * _estimate) div (sum(size) + {_PRIOR_ROWS})"
    )
    for level in levels:
        effect_df = (
            apply_effects(sums_df, effects)
            .groupBy(level)
            .agg(smoothed_residual.alias("_effect"))
        )
        effects[level] = materialize(effect_df)

    clamped_amount = F.expr(f"exp(greatest(least(_estimate / {_SCALE}, 700), -700))")
    return (
        apply_effects(features_df, effects)
        .withColumn(output_col, clamped_amount)
        .drop("_estimate", *levels)
    )
