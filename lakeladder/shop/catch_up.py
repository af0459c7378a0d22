"""Incremental enrichment of orders with their customers' current records.

Orders and customers are first written to their own tables in numbered batches. The enriched table
commits a high-water mark for each source together with its rows, so a run that fails at any point
can safely be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.operators.conform import conform
from lakeladder.operators.joins import filter_by_keys, lookup_join
from lakeladder.operators.versions import latest_per_key
from lakeladder.plans.environment import Environment
from lakeladder.session import run_in_parallel, materialize
from lakeladder.shop.orders import DAILY_ORDERS_TABLE, refresh_daily_orders
from lakeladder.shop.rules import conform_rules

ENRICHED_TABLE = "orders_with_contacts"
CONTACTS_TABLE = "customer_contacts"

_CONTACT_COLUMNS = ["customer_id", "email", "updated"]


def enrich_orders_incrementally(
    env: Environment, orders: DataFrame, customers: DataFrame
) -> int:
    """Update ``orders_with_contacts`` from all landed orders and a batch of customer records.

    Only new orders and the orders of new or changed customers are joined, and only their partitions
    are rewritten. An order is deferred until its customer arrives. Returns the run number.
    """
    warehouse = env.warehouse
    table = env.silver(ENRICHED_TABLE)
    jobs = [
        lambda: refresh_daily_orders(env, orders),
        lambda: _merge_contacts(env, customers),
    ]
    _, run_no = run_in_parallel(env.spark, jobs)
    watermarks = {"load_no": 0, "run_no": 0} | warehouse.properties(table)
    all_orders = env.read_silver(DAILY_ORDERS_TABLE)
    contacts = env.read_silver(CONTACTS_TABLE)

    is_new = F.col("load_no") > watermarks["load_no"]
    changed = contacts.filter(F.col("changed_in") > watermarks["run_no"])
    stale = filter_by_keys(all_orders.filter(~is_new), changed, "customer_id")
    is_insert = is_new | (F.col("added_in") > watermarks["run_no"])
    enriched = materialize(
        lookup_join(
            all_orders.filter(is_new).union(stale),
            contacts,
            "customer_id",
            keys_from=all_orders,
        )
        .filter("added_in IS NOT NULL")
        .withColumn("action", F.when(is_insert, "inserted").otherwise("updated"))
        .withColumn("run_no", F.lit(run_no))
        .drop("added_in", "changed_in")
    )
    if warehouse.exists(table):
        affected_loads = [
            load_no for (load_no,) in enriched.select("load_no").distinct().collect()
        ]
        existing = warehouse.read(table).filter(F.col("load_no").isin(affected_loads))
        enriched = enriched.unionByName(
            filter_by_keys(existing, changed, "customer_id", "anti")
        )
    last_load = warehouse.properties(env.silver(DAILY_ORDERS_TABLE)).get("last_load", 0)
    new_watermarks = {"load_no": last_load, "run_no": run_no}
    warehouse.replace_partitions(table, enriched, ["load_no"], new_watermarks)
    return run_no


def get_actions_since(env: Environment, run_no: int) -> DataFrame:
    """Return enriched orders, with ``action`` set to ``kept`` if unchanged since ``run_no``."""
    action = F.when(F.col("run_no") > run_no, F.col("action")).otherwise("kept")
    return env.read_silver(ENRICHED_TABLE).withColumn("action", action)


def _merge_contacts(env: Environment, customers: DataFrame) -> int:
    """Upsert each customer's latest record, tracking the runs that added and last changed it."""
    warehouse = env.warehouse
    table = env.silver(CONTACTS_TABLE)
    run_no = warehouse.properties(table).get("run_no", 0) + 1
    rules = [
        rule
        for rule in conform_rules(env, "customers")
        if rule.output_column in _CONTACT_COLUMNS
    ]
    df = conform(customers.select(_CONTACT_COLUMNS), rules)
    df = df.withColumns({"added_in": F.lit(run_no), "changed_in": F.lit(run_no)})
    if warehouse.exists(table):
        df = df.unionByName(warehouse.read(table))
    # Break ties by earliest run, so resending a record is a no-op.
    df = df.withColumn("age", -F.col("changed_in"))
    order_by = ["updated", "email", "age"]
    latest = latest_per_key(df, "customer_id", order_by, added_in=F.min("added_in"))
    warehouse.replace(table, latest.drop("age"), properties={"run_no": run_no})
    return run_no
