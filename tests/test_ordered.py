"""Block-wise window operations must match a sequential scan of each key's rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeladder.operators.ordered import (
    as_of_join,
    last_known,
    with_running_aggregate,
    with_next_time,
)
from tests.support import assert_rows, make_df, largest_partition_fraction

KEYS = ["hot"] * 6 + ["warm"] * 2 + ["a", "b", "", None]


def seconds_to_datetime(seconds):
    return (
        None if seconds is None else datetime(1970, 1, 1) + timedelta(seconds=seconds)
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("share_known", [0, 0.004, 0.6])
def test_running_aggregate_matches_sequential_scan(spark, inclusive, share_known):
    rng = random.Random(1)
    steps = sorted(rng.sample(range(-(10**15), 10**15), 2000))
    rows = [
        (
            rng.choice(KEYS),
            step,
            n + rng.randrange(400) if rng.random() < share_known else None,
        )
        for n, step in enumerate(steps)
    ]
    seen, expected = defaultdict(list), []
    for key, step, value in rows:
        current = [] if value is None else [value]
        expected.append(
            (key, step, value, max(seen[key] + current * inclusive, default=None))
        )
        seen[key] += current
    df = make_df(spark, "k string, step bigint, v int", rng.sample(rows, len(rows)))
    result = with_running_aggregate(
        df, F.col("k"), [F.col("step")], F.col("v"), "top", inclusive=inclusive
    )
    assert_rows(result, expected)


def test_forward_fill_propagates_across_blocks_without_skew(spark, as_if_large):
    df = spark.range(20_000, numPartitions=40).selectExpr(
        "sign(id) AS step", "if(id = 0, 'x', null) AS v"
    )
    result = last_known(df, F.lit("one key"), [F.col("step")], F.col("v"), "known")
    assert result.filter("known = 'x'").count() == 20_000
    assert largest_partition_fraction(result) < 0.4


def test_as_of_join_selects_latest_change_at_or_before_event_time(spark):
    rng = random.Random(2)
    times = [None, *range(-5, 40)]
    changes = [
        (rng.choice(KEYS), rng.choice(times), n) for n in rng.sample(range(999), 150)
    ]
    facts = [(rng.choice(KEYS + ["unknown"]), rng.choice(times)) for _ in range(1500)]

    def get_latest_change_id(key, time):
        candidates = [
            (ts, n)
            for k, ts, n in changes
            if None not in (k, ts, time) and k == key and ts <= time
        ]
        return max(candidates, default=(None, None))[1]

    result = as_of_join(
        make_df(
            spark,
            "k string, t timestamp",
            [(k, seconds_to_datetime(t)) for k, t in facts],
        ),
        make_df(
            spark,
            "k string, at timestamp, n bigint",
            [(k, seconds_to_datetime(t), n) for k, t, n in changes * 2],
        ),
        "k",
        "t",
        "at",
        "n",
    )
    assert_rows(
        result.select("k", "t", "change.n"),
        [(k, seconds_to_datetime(t), get_latest_change_id(k, t)) for k, t in facts],
    )


def test_next_time_breaks_ties_by_id(spark):
    rng = random.Random(3)
    rows = sorted(
        (rng.choice(KEYS[:-1]), seconds_to_datetime(rng.randrange(-50, 50)), n)
        for n in range(-400, 400)
    )
    next_times = [
        next_row[1] if next_row[0] == row[0] else None
        for row, next_row in zip(rows, rows[1:])
    ]
    result = with_next_time(
        make_df(spark, "k string, t timestamp, n bigint", rows), "k", "t", "n", "next"
    )
    assert_rows(result, [(*row, time) for row, time in zip(rows, [*next_times, None])])
