"""Country dimension and maintenance jobs for the towns table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.text import is_blank, match_key
from lakeladder.operators.conform import conform
from lakeladder.operators.near_keys import near_keys
from lakeladder.plans.environment import Environment
from lakeladder.session import materialize
from lakeladder.shop.rules import conform_rules
from lakeladder.shop.silver import read_conformed


def build_country_dimension(env: Environment) -> DataFrame:
    """Write ``country_dimension`` with one row per country, so joins to it do not fan out.

    Each row has the latest non-blank continent and code, the latest valid currency quote and the
    town count.
    """

    def aggregate_by_country(table: str, *aggregations: Column) -> DataFrame:
        keyed_df = read_conformed(env, table).withColumn(
            "country_key", match_key("country")
        )
        return (
            keyed_df.dropna(subset="country_key")
            .groupBy("country_key")
            .agg(*aggregations)
        )

    def get_latest_value(column: str, is_valid: Column) -> Column:
        candidate = F.when(is_valid, F.struct("delivery_no", "row_id", column))
        return F.max(candidate)[column].alias(column)

    countries = aggregate_by_country(
        "country",
        get_latest_value("continent", ~is_blank("continent")),
        get_latest_value("country_code", ~is_blank("country_code")),
    )
    has_value = F.isnotnull("value")
    quotes = aggregate_by_country(
        "currency",
        get_latest_value("currency", has_value),
        get_latest_value("value", has_value),
    )
    towns = aggregate_by_country(
        "towns", F.count_distinct(match_key("town")).alias("town_count")
    )
    dimension = countries.join(quotes, "country_key", "left").join(
        towns, "country_key", "left"
    )
    return env.store(
        env.silver("country_dimension"), dimension.fillna({"town_count": 0})
    )


def partition_towns_by_code(env: Environment, table: str) -> DataFrame:
    """Rewrite a towns table in place: trim values, drop ``province``, partition by ``has_code``.

    Partition pruning then lets queries scan only the towns that are missing a code. The job is
    idempotent, so rerun it to recover from an interruption.
    """
    towns = conform(
        env.warehouse.read(table).drop("province"), conform_rules(env, "towns")
    )
    return env.store(
        table, towns.withColumn("has_code", ~is_blank("cod_town")), ["has_code"]
    )


def find_unmatched_towns(towns: DataFrame, airports: DataFrame) -> DataFrame:
    """Return towns with a blank code and no airport match, suggesting lookup keys one edit away."""
    join_key = match_key("town").alias("key")
    lookup_keys = (
        airports.filter(~is_blank("airport_code")).select(join_key).dropna().distinct()
    )
    blank_code_counts = (
        towns.filter(is_blank("cod_town"))
        .select(join_key)
        .dropna()
        .groupBy("key")
        .count()
    )
    unmatched_df = materialize(blank_code_counts.join(lookup_keys, "key", "anti"))
    return unmatched_df.join(
        near_keys(unmatched_df.select("key"), lookup_keys), "key", "left"
    ).selectExpr(
        "key AS town_key",
        "count AS row_count",
        "coalesce(near_count, 0) AS near_count",
        "suggestion",
    )
