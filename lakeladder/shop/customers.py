"""Customer deduplication, export upserts and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.text import match_key, trim_to_null
from lakeladder.operators.components import connected_components
from lakeladder.operators.conform import conform
from lakeladder.operators.joins import lookup_join
from lakeladder.operators.ordered import as_of_join
from lakeladder.operators.versions import latest_per_key, upsert_newer
from lakeladder.plans.environment import Environment
from lakeladder.shop.bronze import read_customer_export
from lakeladder.shop.rules import conform_rules
from lakeladder.shop.silver import read_conformed

# An email address shared by more accounts than this is treated as a placeholder.
MAX_ACCOUNTS_PER_EMAIL = 10

_VERSION_ORDER = ["updated", "email", "iso_code", "profile"]


def build_current_customers(env: Environment) -> DataFrame:
    """Write ``customers_current``: each customer's latest version and bronze ``row_count``."""
    latest = _conform_latest_versions(
        env, env.read_bronze("customers"), row_count=F.count("*")
    )
    return env.store(env.silver("customers_current"), latest)


def merge_customer_export(env: Environment, folder: str) -> DataFrame:
    """Upsert a folder of JSON Lines customers into ``customer_register`` and return that table.

    The table is initialized with each customer's latest bronze version. The upsert inserts new ids
    and updates a row only if the export is strictly newer, never changing an assigned ``iso_code``.
    The two schemas are merged, and columns missing from the export keep their existing values.
    ``action`` records what the last merge did to each row.
    """
    table = env.silver("customer_register")
    if not env.warehouse.exists(table):
        env.warehouse.replace(
            table,
            _conform_latest_versions(
                env, _to_register_schema(env.read_bronze("customers"))
            ),
        )
    existing = env.warehouse.read(table).drop("action")
    export = _to_register_schema(read_customer_export(env.spark, folder))
    updates = _conform_latest_versions(
        env, export.withColumn("iso_code", F.lit(None).cast("string"))
    ).drop("iso_code")
    return env.store(table, upsert_newer(existing, updates, "customer_id", "updated"))


def normalize_identities(customers: DataFrame, existing: DataFrame) -> DataFrame:
    """Cast ``customer_id`` to a trimmed string, and lowercase ``email`` or null it if invalid.

    An email is invalid if it has no ``@`` or is shared by too many ``existing`` accounts.
    """
    placeholders = (
        existing.groupBy(match_key("email").alias("email"))
        .agg(F.count_distinct("customer_id").alias("_accounts"))
        .filter(F.col("_accounts") > MAX_ACCOUNTS_PER_EMAIL)
    )
    email = F.when(
        F.col("email").contains("@") & F.isnull("_accounts"), match_key("email")
    )
    return (
        lookup_join(customers, placeholders, "email", match_key("email"))
        .withColumns(
            {"customer_id": F.trim(F.col("customer_id").cast("string")), "email": email}
        )
        .drop("_accounts")
    )


def with_customer_at_order_time(env: Environment, orders: DataFrame) -> DataFrame:
    """Add the customer's ``updated``, ``email`` and ``iso_code`` as of each conformed order.

    Unlike a plain join on the id, this returns one row per order even with many customer versions.
    """
    customer_cols = ["updated", "email", "iso_code"]
    versions = read_conformed(env, "customers").select("customer_id", *customer_cols)
    joined = as_of_join(
        orders, versions, "customer_id", "order_timestamp", *customer_cols
    )
    return joined.select(*orders.columns, *(f"change.{name}" for name in customer_cols))


def get_customer_countries(customers: DataFrame) -> DataFrame:
    """Return the minimum ``iso_code`` across the versions of each ``customer_id``."""
    min_iso_code = F.min(trim_to_null("iso_code"))
    return customers.groupBy("customer_id").agg(min_iso_code.alias("iso_code"))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customer ids linked by shared email addresses, directly or transitively."""
    valid_customers = customers.filter("customer_id IS NOT NULL")
    emails = valid_customers.select("customer_id", match_key("email").alias("email"))
    emails = emails.filter(F.col("email").contains("@")).distinct()
    shared = (
        emails.groupBy("email")
        .agg(F.count("*").alias("accounts"), F.min("customer_id").alias("first_id"))
        .filter(F.col("accounts").between(2, MAX_ACCOUNTS_PER_EMAIL))
    )
    edges = lookup_join(emails, shared, "email").selectExpr(
        "customer_id AS a", "first_id AS b"
    )
    ids = valid_customers.select("customer_id").distinct()
    return lookup_join(
        ids, connected_components(edges), "node", F.col("customer_id")
    ).selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _to_register_schema(customers: DataFrame) -> DataFrame:
    return customers.drop("corrupt_record").withColumnRenamed("action", "source_action")


def _conform_latest_versions(
    env: Environment, customers: DataFrame, **totals: Column
) -> DataFrame:
    """Conform and keep each customer's latest version, parsing profiles after deduplication."""
    rules = conform_rules(env, "customers")
    conformed = conform(customers, [rule for rule in rules if not rule.parses_json])
    valid_customers = conformed.filter("customer_id != ''")
    latest = latest_per_key(valid_customers, "customer_id", _VERSION_ORDER, **totals)
    return conform(latest, [rule for rule in rules if rule.parses_json])
