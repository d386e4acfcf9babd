"""Tests for the block-wise ordered operators, compared with plain Python loops over each key."""

import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import EPOCH, HOUR, MINUTE
from skyledger.operators import ordered
from tests.feeds import collect_records


@pytest.fixture(scope="module")
def series():
    """Time series around the epoch for a dense, a sparse and a single-row key, sorted by key and time."""
    rng = random.Random(5)
    row_counts = {"dense": 900, "lone": 1, "sparse": 30}
    return [
        {
            "key": key,
            "at": EPOCH + step * 2 * MINUTE,
            "value": rng.choice([None, 1, 1, 1, 1, 1, 7]),
        }
        for key, row_count in row_counts.items()
        for step in sorted(rng.sample(range(-900, 900), row_count))
    ]


@pytest.fixture(scope="module")
def rows(spark, series):
    return spark.createDataFrame(pa.Table.from_pylist(series)).repartition(5)


def group_by_key(series):
    return [list(group) for _, group in groupby(series, lambda row: row["key"])]


def total(agg_func, rows):
    values = [row["value"] for row in rows if row["value"] is not None]
    return agg_func(values) if values else None


def test_lag_and_lead_cross_block_boundaries(rows, series):
    offsets = {"back": -3, "previous": -1, "ahead": 2}
    result = ordered.with_offset_rows(
        rows, ["key"], "at", ordered.time_block("at"), ["at"], offsets
    )
    expected = [
        row
        | {
            name: (
                {"at": group[index + offset]["at"]}
                if 0 <= index + offset < len(group)
                else None
            )
            for name, offset in offsets.items()
        }
        for group in group_by_key(series)
        for index, row in enumerate(group)
    ]
    assert collect_records(result, "key", "at") == expected


@pytest.mark.parametrize("max_gap", [None, 8 * MINUTE, 2 * HOUR])
def test_runs_merge_across_blocks(rows, series, max_gap):
    expected = []
    for row in series:
        last_run = expected[-1] if expected else {}
        same_key_and_value = (last_run.get("key"), last_run.get("value")) == (
            row["key"],
            row["value"],
        )
        if same_key_and_value and (
            max_gap is None or row["at"] - last_run["ended_at"] <= max_gap
        ):
            last_run.update(ended_at=row["at"], row_count=last_run["row_count"] + 1)
        else:
            bounds = {"started_at": row["at"], "ended_at": row["at"]}
            expected.append(
                {"key": row["key"], "value": row["value"], **bounds, "row_count": 1}
            )
    result = ordered.aggregate_runs(rows, ["key"], "at", ["value"], max_gap=max_gap)
    assert collect_records(result, "key", "started_at") == expected


@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals_carry_across_blocks(rows, series, backwards):
    result = ordered.with_running_aggregates(
        rows, ["key"], "at", {"value": F.sum}, backwards
    )
    expected = [
        row | {"value": total(sum, group[index:] if backwards else group[: index + 1])}
        for group in group_by_key(series)
        for index, row in enumerate(group)
    ]
    assert collect_records(result, "key", "at") == expected


@pytest.mark.parametrize("span", [HOUR, 2 * HOUR, 7 * HOUR, 90 * MINUTE])
def test_rolling_window_bounds_are_inclusive(rows, series, span):
    input_df = rows.withColumn("top", F.col("value"))
    result = ordered.compute_rolling_aggregates(
        input_df, ["key"], "at", span, {"value": F.sum, "top": F.max}
    )
    expected = []
    for group in group_by_key(series):
        for row in group:
            window = [
                other for other in group if row["at"] - span <= other["at"] <= row["at"]
            ]
            expected.append(
                row | {"value": total(sum, window), "top": total(max, window)}
            )
    assert collect_records(result, "key", "at") == expected


def test_blocks_stay_balanced_with_skewed_sort_key(spark):
    skewed_df = spark.range(4000).select((F.col("id") ** 5).cast("long").alias("order"))
    blocks = [
        row["block"]
        for row in collect_records(
            ordered.with_balanced_blocks(skewed_df, "order", 8), "order"
        )
    ]
    assert blocks == sorted(blocks)
    assert all(380 <= blocks.count(block) <= 620 for block in range(8))


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(5000).select(F.xxhash64("id").alias("order"))
    result = ordered.with_global_row_number(
        unsorted_df, ["order"], "number", first=2**40
    )
    assert result.rdd.getNumPartitions() > 1
    assert [row["number"] for row in collect_records(result, "order")] == list(
        range(2**40, 2**40 + 5000)
    )
