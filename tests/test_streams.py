"""Test that streaming jobs match their batch SQL across incremental runs and failure recovery."""

import json
import os
from collections import Counter
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeladder.operators.fill import Fill, fill_at_random
from lakeladder.plans.environment import Environment
from lakeladder.plans.stages import fill_table
from lakeladder.queries import streams as queries
from lakeladder.queries import streams_sql
from lakeladder.queries.snapshot import bronze_environment, read_table
from lakeladder.shop import streams
from lakeladder.shop.category_sales import update_category_sales
from lakeladder.sources.warehouse import Warehouse
from lakeladder.streaming.batches import BATCH_COLUMN, for_each_batch
from lakeladder.streaming.merges import KeyedTable
from lakeladder.streaming.runs import read_parquet_stream
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_parquet_mtimes,
    make_df,
    collect_rows,
    inject_failure,
)


@pytest.mark.parametrize(
    ("name", "source", "direction", "stopping_write"),
    [
        ("stream_order_feed", "order_feed", "ascending", 1),
        ("stream_enrich_orders", "book_orders", "ascending", 1),
        ("stream_dedup_towns", "landing_towns", "ascending", 1),
        ("stream_orders_upsert", "book_orders", "descending", 1),
        ("stream_book_changes_merge", "book_changes", "descending", 1),
        ("stream_daily_sales", "book_orders", "descending", 1),
        ("stream_late_orders", "book_orders", "ascending", 1),
        ("stream_late_orders", "book_orders", "ascending", 2),
    ],
)
def test_stream_matches_batch_sql_after_restart(
    spark,
    env,
    odd_snapshot,
    tmp_path,
    monkeypatch,
    name,
    source,
    direction,
    stopping_write,
):
    rows = pq.read_table(f"{odd_snapshot}/{source}.parquet")
    rows = rows.take(pc.sort_indices(rows, [("delivery_no", direction)]))
    chunk_size = -(-len(rows) // 4)
    monkeypatch.setattr(Environment, "scratch", lambda _: env)
    monkeypatch.setattr(
        queries,
        "stream_table",
        lambda *_: read_parquet_stream(spark, str(tmp_path), max_files=1),
    )

    def write_and_run(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                rows.slice(chunk_id * chunk_size, chunk_size),
                tmp_path / f"{chunk_id}.parquet",
            )
            os.utime(tmp_path / f"{chunk_id}.parquet", (1e9 + chunk_id, 1e9 + chunk_id))
        return getattr(queries, name)(spark, odd_snapshot)

    write_and_run(0)
    inject_failure(monkeypatch, Warehouse, "publish", call=stopping_write, after=True)
    with pytest.raises(StreamingQueryException, match="Stop"):
        write_and_run(1)
    assert_matches_sql(
        write_and_run(2, 3), getattr(streams_sql, name.upper()), odd_snapshot
    )


def summed(rows):
    return rows.groupBy("id").agg(F.sum("times").alias("times"))


def test_merge_accepts_plain_table_and_fill_preserves_last_batch(spark, env):
    table = KeyedTable(env.silver("t"), "id", summed)
    schema = "id bigint, times bigint"
    env.store(table.name, make_df(spark, schema, [(1, 1), (2, None)]))
    table.merge(env.warehouse, make_df(spark, schema, [(1, 1)]), {"last_batch": 4})
    constant_fill = Fill("times", fill_at_random, low=10, high=10, data_type=LongType())
    fill_table(env.warehouse, table.name, [constant_fill])
    assert env.warehouse.properties(table.name)["last_batch"] == 4

    table.merge(env.warehouse, make_df(spark, schema, [(2, 1)]))
    assert_rows(table.read(env.warehouse), [(1, 2), (2, 11)])


def test_merge_writes_incrementally_until_compaction_threshold(spark, env):
    table = KeyedTable(env.silver("t"), "id", summed)

    def merge_and_count_written_rows(*ids):
        existing_files = get_parquet_mtimes(env.warehouse.root)
        table.merge(
            env.warehouse,
            make_df(spark, "id bigint, times bigint", [(n, 1) for n in ids]),
        )
        new_files = get_parquet_mtimes(env.warehouse.root).keys() - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    batches = [[*range(1000), None], [7, 7, 500, 999], [], [7, 2000], range(300), [1]]
    expected_counts = Counter()
    for ids, expected_rows_written in zip(batches, [1000, 3, 0, 2, 300, 1001]):
        assert merge_and_count_written_rows(*ids) == expected_rows_written
        expected_counts.update(n for n in ids if n is not None)
        assert_rows(table.read(env.warehouse), expected_counts.items())


def test_deduplicates_towns_without_scanning_target_table(spark, env, tmp_path):
    def write_and_run(*towns):
        rows = [("ES", town, None) for town in towns]
        towns_df = make_df(spark, "country string, town string, cod_town string", rows)
        towns_df.write.mode("append").parquet(str(tmp_path))
        return streams.append_unseen_towns(
            env, read_parquet_stream(spark, str(tmp_path))
        )

    for path in write_and_run("Lugo", "Vigo").inputFiles():
        Path(path.removeprefix("file:")).write_text("spoiled on purpose for this test")
    assert_rows(
        write_and_run(" Vigo", "Jaca").filter("batch_no = 1").select("town"), ["Jaca"]
    )


def test_category_sales_processes_both_feeds_after_restart(
    spark, data_root, tmp_path, monkeypatch
):
    snapshot_dir = str(data_root / "sf0.01")
    env = bronze_environment(spark, snapshot_dir, "books")

    def write_and_run(**bucket_by_feed):
        for feed, bucket in bucket_by_feed.items():
            bucket_df = read_table(spark, snapshot_dir, feed).filter(
                f"pmod(hash(*), 3) = {bucket}"
            )
            bucket_df.write.mode("append").parquet(str(tmp_path / feed))
        feeds = (
            read_parquet_stream(spark, str(tmp_path / name))
            for name in ("order_feed", "book_changes")
        )
        return update_category_sales(env, *feeds)

    write_and_run(order_feed=0, book_changes=0)
    inject_failure(monkeypatch, Warehouse, "publish", call=3)
    with pytest.raises(StreamingQueryException, match="Stop"):
        write_and_run(order_feed=1, book_changes=1)
    sales_df = write_and_run(order_feed=2, book_changes=2)
    assert_matches_sql(sales_df, streams_sql.FEEDS_TO_CATEGORY_SALES, snapshot_dir)
    for feed in ("order_feed", "book_changes"):
        assert_rows(
            env.read_bronze(feed).drop(BATCH_COLUMN),
            collect_rows(read_table(spark, snapshot_dir, feed)),
        )


def test_out_of_order_update_does_not_restore_deleted_book(spark, env, tmp_path):
    book_exprs = [
        "'B1' AS book_id",
        "'T' AS title",
        "'A' AS author",
        "'C' AS category",
        "1D AS price",
    ]
    env.warehouse.provide(env.bronze("books"), spark.range(1).selectExpr(*book_exprs))

    def apply_change_and_count(epoch_seconds, change_type):
        change_exprs = [
            f"{epoch_seconds}L AS change_id",
            f"timestamp_seconds({epoch_seconds}) AS changed_at",
        ]
        change_df = spark.range(1).selectExpr(
            *book_exprs, *change_exprs, f"'{change_type}' AS change_type"
        )
        change_df.write.mode("append").parquet(str(tmp_path))
        return streams.merge_book_changes(
            env, read_parquet_stream(spark, str(tmp_path))
        ).count()

    assert [
        apply_change_and_count(5, "DELETE"),
        apply_change_and_count(3, "UPDATE"),
        apply_change_and_count(7, "INSERT"),
    ] == [0, 0, 1]


def test_late_and_on_time_order_counts_sum_to_total(spark, env, odd_snapshot):
    orders_stream = read_parquet_stream(spark, f"{odd_snapshot}/book_orders.*")
    late_count = streams.split_late_orders(env, orders_stream).count()
    total_count = pq.read_metadata(f"{odd_snapshot}/book_orders.parquet").num_rows
    assert 0 < late_count == total_count - env.read_silver("orders_on_time").count()


def test_order_feed_keeps_nested_books_and_quarantines_malformed_lines(
    spark, env, tmp_path
):
    valid_json = json.dumps(
        {
            "order_id": 1,
            "order_timestamp": "2025-01-01",
            "quantity": 2,
            "books": [{"book_id": "B"}],
        }
    )
    lines_df = make_df(
        spark,
        "line_id bigint, raw_line string",
        [(1, valid_json), (2, valid_json[:20])],
    )
    lines_df.write.mode("append").parquet(str(tmp_path))
    accepted_df, quarantined_df = streams.split_order_feed(
        env, read_parquet_stream(spark, str(tmp_path))
    )
    assert_rows(accepted_df.select("order_id", "books"), [(1, [("B", None, None)])])
    assert_rows(
        quarantined_df.select("raw_line", "status"), [(valid_json[:20], "malformed")]
    )


def test_table_rejects_batches_from_different_checkpoint(spark, env, tmp_path):
    spark.range(3).write.mode("append").parquet(str(tmp_path))

    def run_stream(checkpoint):
        stream = read_parquet_stream(spark, str(tmp_path))
        for_each_batch(
            env.warehouse,
            stream,
            checkpoint,
            lambda batch: batch.append(env.silver("t"), batch.rows),
        )

    run_stream(env.checkpoint("one"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream(env.checkpoint("two"))
