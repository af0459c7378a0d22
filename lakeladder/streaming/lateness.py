"""Routing of late-arriving rows to a separate table, based on event times in earlier deliveries.

A Spark watermark would drop these rows, and its progress would depend on the micro-batch size.
Instead, the maximum event time of each delivery is tracked in a dedicated table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.operators.joins import lookup_join
from lakeladder.operators.ordered import with_running_aggregate
from lakeladder.session import run_in_parallel
from lakeladder.sources.warehouse import compact_partitions
from lakeladder.streaming.batches import MicroBatch


def route_late_rows(
    batch: MicroBatch,
    main_table: str,
    late_table: str,
    time_col: str,
    delivery_col: str,
    allowed_lateness: timedelta,
) -> None:
    """Append each row to the main or late table. Deliveries must arrive in ascending order.

    A row is late if its event time is more than ``allowed_lateness`` before ``seen_until``, the
    maximum event time across all earlier deliveries. Late rows are stored with that column.
    """
    seen_until_df = _update_delivery_progress(
        batch, f"{main_table}_reached", time_col, delivery_col
    )
    rows = lookup_join(batch.rows, seen_until_df, delivery_col)
    delay_micros = F.unix_micros("seen_until") - F.unix_micros(time_col)
    is_late = F.coalesce(
        delay_micros > allowed_lateness // timedelta(microseconds=1), F.lit(False)
    )
    run_in_parallel(
        batch.warehouse.spark,
        [
            lambda: batch.append(late_table, compact_partitions(rows.filter(is_late))),
            lambda: batch.append(main_table, rows.filter(~is_late).drop("seen_until")),
        ],
    )


def _update_delivery_progress(
    batch: MicroBatch, progress_table: str, time_col: str, delivery_col: str
) -> DataFrame:
    """Record each delivery's maximum event time. Safe to replay because max is idempotent."""
    warehouse = batch.warehouse
    event_times_df = batch.rows.select(delivery_col, F.col(time_col).alias("reached"))
    if warehouse.exists(progress_table):
        event_times_df = event_times_df.unionByName(warehouse.read(progress_table))
    max_times_df = event_times_df.groupBy(delivery_col).agg(
        F.max("reached").alias("reached")
    )
    warehouse.replace(progress_table, max_times_df)
    return with_running_aggregate(
        warehouse.read(progress_table),
        key=F.lit(0),
        order=[F.col(delivery_col)],
        value=F.col("reached"),
        name="seen_until",
        inclusive=False,
    ).drop("reached")
