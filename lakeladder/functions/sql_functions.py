"""UDFs for SQL queries. They are defined in SQL, so Spark inlines them into the query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakeladder.functions.names import quoted, sql_text


def register_email_url(spark: SparkSession, name: str) -> None:
    """Register ``name(email)``, which returns the domain's URL, or null if there is no ``@``."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(email STRING) RETURNS STRING
        RETURN 'https://www.' || get(split(email, '@', 3), 1)
        """)


def register_choice(
    spark: SparkSession, name: str, options: Sequence[str], seed: int = 0
) -> None:
    """Register ``name(key)``, which samples an option uniformly and deterministically per key.

    When called without a key, it samples a new value for every row on every run.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(draw_key STRING DEFAULT uuid())
        RETURNS STRING
        RETURN elt(
            1 + int(pmod(xxhash64({int(seed)}, draw_key), {len(options)})),
            {", ".join(map(sql_text, options))}
        )
        """)
