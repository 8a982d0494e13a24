"""Validate general-purpose operators and functions against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit

from tests.support import MANY_PARTITIONS_CONF, at, to_multiset, create_df
from tickloom.functions import dates
from tickloom.operators.components import find_connected_components
from tickloom.operators.intervals import (
    compute_daily_peak_overlap,
    merge_bursts,
    assign_burst_numbers,
)
from tickloom.operators.markov import project_shares
from tickloom.operators.moving import MovingStatistic, with_moving_statistics
from tickloom.operators.ordered import Timeline
from tickloom.operators.pairs import build_unique_pairs
from tickloom.operators.ranking import first_per_key, last_per_key
from tickloom.operators.smoothing import ExponentialAverage, with_exponential_averages
from tickloom.runtime import estimate_size_bytes

START = at("2025-03-08 23:00:00")
INTERVALS_SCHEMA = "key int, first_ts timestamp_ntz, last_ts timestamp_ntz, hits bigint"


def generate_random_intervals(count: int) -> list[tuple]:
    rng = random.Random(3)
    starts = [START + timedelta(minutes=10 * rng.randrange(600)) for _ in range(count)]
    return [
        (rng.randrange(3), ts, ts + timedelta(minutes=rng.choice([0, 0, 10, 200])), 1)
        for ts in starts
    ]


def test_add_weekdays_matches_numpy_for_every_day_of_week(spark):
    cases = [
        (at("2025-03-03 02:30:00") + timedelta(days=day), steps)
        for day in range(7)
        for steps in range(1, 13)
    ]
    df = create_df(spark, "ts timestamp_ntz, steps int", cases)
    for ts, steps, shifted in df.select(
        "*", dates.add_weekdays(col("ts"), col("steps"))
    ).collect():
        assert (shifted.date(), shifted.time()) == (
            np.busday_offset(ts.date(), steps, roll="backward").item(),
            ts.time(),
        )


def test_next_day_crosses_months_and_years(spark):
    expected = {
        "2024-02-28": "2024-02-29",
        "2023-02-28": "2023-03-01",
        "2024-12-31": "2025-01-01",
        "2024-1-9": "2024-01-10",
    }
    days_df = create_df(spark, "day string", zip(expected))
    assert (
        dict(days_df.select("day", dates.format_next_day(col("day"))).collect())
        == expected
    )


def test_first_and_last_per_key_prefer_non_null_values(spark):
    df = create_df(
        spark, "key int, rank int", [(1, None), (1, 2), (1, 2), (1, 5), (None, None)]
    )
    assert to_multiset(first_per_key(df, ["key"], ["rank"])) == Counter(
        [(1, 2), (None, None)]
    )
    assert to_multiset(last_per_key(df, ["key"], ["rank"])) == Counter(
        [(1, 5), (None, None)]
    )


@pytest.mark.parametrize("split", [False, True])
def test_timeline_computes_lag_lead_and_row_number(spark, settings, split):
    settings(MANY_PARTITIONS_CONF)
    rng = random.Random(4)
    rows = [
        (
            rng.choice([1, 1, 1, 2, None]),
            rng.randrange(3),
            tiebreaker,
            tiebreaker or None,
        )
        for tiebreaker in range(100)
    ]
    timeline = Timeline(["key"], ["time", "tie"], split)
    result_df = timeline.cut(
        create_df(spark, "key int, time int, tie int, value int", rows), "key"
    )
    result_df = timeline.with_previous(result_df, "value", "previous")
    result_df = timeline.with_next(
        timeline.with_number(result_df, "number"), "value", "next"
    )

    expected = Counter()
    for key in (1, 2, None):
        sorted_rows = sorted(row[1:] for row in rows if row[0] == key)
        values = [None, *(value for *_, value in sorted_rows), None]
        for row_number, (_, tiebreaker, _) in enumerate(sorted_rows, 1):
            expected[
                tiebreaker, values[row_number - 1], row_number, values[row_number + 1]
            ] += 1
    assert to_multiset(result_df, "tie", "previous", "number", "next") == expected


def test_burst_merging_and_numbering_match_sweep_line_reference(spark):
    gap = timedelta(minutes=30)
    rows = generate_random_intervals(150)
    bursts, expected_numbered = [], Counter()
    for key, first_ts, last_ts, hits in sorted(rows):
        if bursts and bursts[-1][0] == key and first_ts <= bursts[-1][2] + gap:
            bursts[-1] = (
                key,
                bursts[-1][1],
                max(last_ts, bursts[-1][2]),
                bursts[-1][3] + hits,
            )
        else:
            bursts.append((key, first_ts, last_ts, hits))
        expected_numbered[
            key, first_ts, last_ts, hits, sum(burst[0] == key for burst in bursts)
        ] += 1

    first_batch_df = merge_bursts(
        create_df(spark, INTERVALS_SCHEMA, rows[:70]), ["key"], gap
    )
    assert to_multiset(
        merge_bursts(
            first_batch_df.union(create_df(spark, INTERVALS_SCHEMA, rows[70:])),
            ["key"],
            gap,
        )
    ) == Counter(bursts)
    for split in (False, True):
        result_df = assign_burst_numbers(
            create_df(spark, INTERVALS_SCHEMA, rows), ["key"], gap, split
        )
        assert (
            to_multiset(result_df, "key", "first_ts", "last_ts", "hits", "burst_no")
            == expected_numbered
        )


def test_daily_peak_overlap_matches_brute_force_count(spark):
    rows = generate_random_intervals(300)
    daily_peaks = {}
    for start in sorted({row[1] for row in rows}):
        overlap_count = sum(
            first_ts <= start <= last_ts for _, first_ts, last_ts, _ in rows
        )
        if overlap_count > daily_peaks.get(start.date(), (0,))[0]:
            daily_peaks[start.date()] = (overlap_count, start)
    assert to_multiset(
        compute_daily_peak_overlap(create_df(spark, INTERVALS_SCHEMA, rows))
    ) == Counter((day, *peak) for day, peak in daily_peaks.items())


def test_connected_components_merge_long_chain_across_tasks(spark, settings):
    chain = random.Random(5).sample(range(-100, 100), 120)
    star = [(2000, leaf) for leaf in range(1000, 1100)]
    edges = [*zip(chain, chain[1:]), *star, (7000, 7000), (5001, 5000), (5000, 5001)]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    roots_df = find_connected_components(
        create_df(spark, "a bigint, b bigint", edges), batches_per_piece=1
    )
    components = [chain, [2000, *range(1000, 1100)], [5000, 5001]]
    assert to_multiset(roots_df) == Counter(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )
    # If the plan's size estimate grew with every iteration, query planning would stall on a longer chain.
    assert estimate_size_bytes(roots_df) < 1_000_000


def test_build_unique_pairs_returns_each_pair_once(spark):
    names = [f"n{index:02d}" for index in range(20)]
    pairs_df = build_unique_pairs(
        create_df(spark, "name string", zip(names)), "name", tiles_per_side=3
    )
    assert to_multiset(pairs_df, "a.name", "b.name") == Counter(combinations(names, 2))


@pytest.mark.parametrize(
    ("weight", "block_rows"), [(0.001, 128), (2 / 13, 3), (2 / 13, None), (0.9, None)]
)
def test_exponential_average_matches_pandas_across_blocks(spark, weight, block_rows):
    values = [None, *np.random.default_rng(6).lognormal(size=700).tolist()]
    df = create_df(spark, "place int, value double", enumerate(values)).withColumn(
        "key", lit(1)
    )
    result_df = with_exponential_averages(
        df,
        ["key"],
        "place",
        {"average": ExponentialAverage("value", weight)},
        block_rows,
    )
    expected = pd.Series(values).ewm(alpha=weight, adjust=False).mean()
    np.testing.assert_allclose(
        result_df.orderBy("place").toPandas()["average"], expected, rtol=1e-11
    )


def test_moving_statistics_stay_accurate_after_outlier_leaves_window(spark):
    values = np.random.default_rng(7).normal(10, 0.01, size=120)
    values[20] = 1e15
    statistics = {
        "mean_7": MovingStatistic("mean", "value", 7),
        "stddev_30": MovingStatistic("stddev", "value", 30),
    }
    df = create_df(spark, "place int, value double", enumerate(values.tolist()))
    result = (
        with_moving_statistics(df, Window.orderBy("place"), statistics)
        .orderBy("place")
        .toPandas()
    )
    sliding_windows = np.lib.stride_tricks.sliding_window_view
    np.testing.assert_allclose(
        result["mean_7"],
        [*[np.nan] * 6, *sliding_windows(values, 7).mean(axis=1)],
        rtol=1e-12,
    )
    expected_stddevs = sliding_windows(values, 30).std(axis=1, ddof=1)
    np.testing.assert_allclose(
        result["stddev_30"], [*[np.nan] * 29, *expected_stddevs], rtol=1e-9
    )


def test_markov_projection_matches_matrix_powers(spark):
    shares_df = create_df(
        spark, "state string, share double", [("a", 0.75), ("b", 0.25), ("c", 0.0)]
    )
    rows = [("a", "b", 1.0), ("b", "b", 0.4), ("b", "c", 0.6)]
    transitions_df = create_df(
        spark, "state string, next_state string, probability double", rows
    )
    result = (
        project_shares(shares_df, transitions_df, 3)
        .orderBy("step_no", "state")
        .toPandas()
    )
    transition_matrix = np.array([[0, 1, 0], [0, 0.4, 0.6], [0, 0, 1]])
    expected = [
        [0.75, 0.25, 0] @ np.linalg.matrix_power(transition_matrix, step)
        for step in range(4)
    ]
    np.testing.assert_allclose(result["share"], np.concatenate(expected), atol=1e-15)
