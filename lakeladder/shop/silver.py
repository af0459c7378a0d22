"""Missing-value fills for the shop's silver tables, including the legacy country table fill."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakeladder.operators.conform import conform
from lakeladder.operators.fill import Fill, fill_at_random, fill_from_map
from lakeladder.plans.environment import Environment
from lakeladder.plans.stages import FillReport, apply_fills, fill_table, preview_fills
from lakeladder.shop.lookups import COUNTRY_CODES, COUNTRY_SEAS, TOWN_AIRPORTS
from lakeladder.shop.rules import conform_rules
from lakeladder.sources.warehouse import Warehouse

QUOTE_RANGE = (5, 100)


def read_conformed(env: Environment, table: str) -> DataFrame:
    """Read a bronze table and apply the shop's conform rules without writing the result."""
    return conform(env.read_bronze(table), conform_rules(env, table))


def shop_fills(
    seed: int = 0, quote_range: tuple[float, float] = QUOTE_RANGE
) -> dict[str, list[Fill]]:
    """Return the four fills, grouped by table in execution order.

    An exact match on country name overwrites any existing country code. Seas and airport codes are
    filled only where blank, and missing currency quotes are imputed with random values.
    """
    low, high = quote_range
    code_options = {
        "key": "country",
        "values": COUNTRY_CODES,
        "overwrite": True,
        "exact": True,
    }
    return {
        "country": [
            Fill("country_code", fill_from_map, **code_options),
            Fill("oceans", fill_from_map, key="country", values=COUNTRY_SEAS),
        ],
        "towns": [Fill("cod_town", fill_from_map, key="town", values=TOWN_AIRPORTS)],
        "currency": [Fill("value", _fill_quotes, low=low, high=high, seed=seed)],
    }


def fill_silver(
    env: Environment,
    seed: int = 0,
    quote_range: tuple[float, float] = QUOTE_RANGE,
    targets: Mapping[str, str] | None = None,
) -> dict[str, list[FillReport]]:
    """Apply the four fills in order to the stored silver tables and return the reports by table.

    Each table is overwritten in place unless ``targets`` maps it to a different output table.
    """
    return {
        table: fill_table(
            env.warehouse, env.silver(table), fills, (targets or {}).get(table)
        )
        for table, fills in shop_fills(seed, quote_range).items()
    }


def fill_blank_country_fields(
    warehouse: Warehouse,
    table: str,
    *,
    key: str = "country",
    code_column: str = "country_code",
    sea_column: str = "oceans",
    save: bool = True,
) -> tuple[DataFrame, list[FillReport]]:
    """Fill blank country codes and seas without overwriting existing values.

    Returns the filled rows and a report per column. With ``save=False`` the table is not modified.
    """
    fills = [
        Fill(code_column, fill_from_map, key=key, values=COUNTRY_CODES),
        Fill(sea_column, fill_from_map, key=key, values=COUNTRY_SEAS),
    ]
    if save:
        reports = fill_table(warehouse, table, fills)
        return warehouse.read(table), reports
    df = warehouse.read(table)
    return apply_fills(df, fills), preview_fills(df, fills)


def _fill_quotes(quotes: DataFrame, column: str, **options: float) -> DataFrame:
    """Fill missing quotes with random values, keyed on ``row_id`` if present to avoid a shuffle."""
    key_columns = [name for name in quotes.columns if name == "row_id"]
    return fill_at_random(quotes, column, key=key_columns, **options)
