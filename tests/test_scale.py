"""Scalability tests for large, skewed data: physical plans, hot keys and the shared checkpoint directory."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    repeat,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.support import (
    MANY_PARTITIONS_CONF,
    assert_matches_sql,
    at,
    to_multiset,
    create_df,
)
from tickloom import runtime
from tickloom.forecasting import series
from tickloom.plans import price_refresh, price_upsert
from tickloom.plans import queries as jobs
from tickloom.prices import queries as prices
from tickloom.prices import revisions
from tickloom.sessions import channels, hits
from tickloom.sessions import queries as sessions
from tickloom.sessions.summary import summarize
from tickloom.sources.datasets import read_dataset
from tickloom.streaming import queries as streams
from tickloom.tables import (
    PRICE_HISTORY,
    SERIES_RESPONSES,
    SESSION_TIMESTAMP,
    USER_SESSION_CHANNEL,
)


def get_physical_plan(df) -> str:
    """Return the physical plan, or the final adaptive (AQE) plan if the query has already run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def raw(spark, odd_dir):
    return [
        read_dataset(spark, odd_dir, spec)
        for spec in (USER_SESSION_CHANNEL, SESSION_TIMESTAMP)
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_isolating_hot_keys_does_not_change_results(spark, request, settings, folder):
    settings(MANY_PARTITIONS_CONF)
    data_dir = request.getfixturevalue(folder)
    channels_df, timestamps_df, responses_df = (
        read_dataset(spark, data_dir, spec)
        for spec in (USER_SESSION_CHANNEL, SESSION_TIMESTAMP, SERIES_RESPONSES)
    )
    transitions_df = channels.count_transitions(
        summarize(channels_df, timestamps_df), busy_rows=2
    )
    assert_matches_sql(
        sessions.channel_transitions,
        channels.compute_transition_probabilities(transitions_df),
        data_dir,
    )
    assert_matches_sql(
        sessions.session_durations,
        hits.compute_session_durations(timestamps_df, busy_rows=2),
        data_dir,
    )
    visits_df = hits.sessionize_visits(
        channels_df, timestamps_df, busy_rows=2, shared_session_rows=1
    )
    assert_matches_sql(sessions.user_visits, visits_df, data_dir)
    assert_matches_sql(
        prices.price_revision_history,
        revisions.build_bar_versions(responses_df, busy_rows=2),
        data_dir,
    )


def test_sessionize_shuffles_hits_time_buckets_and_session_users_once_each(
    settings, monkeypatch, raw
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    monkeypatch.setattr(
        hits,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or runtime.materialize(df),
    )
    hits.sessionize_visits(*raw)
    assert plans[0].count("Exchange") == 3 and "Broadcast" not in plans[0]


@pytest.mark.parametrize(
    "limits", [{}, {"busy_rows": 2}, {"busy_rows": 2, "shared_session_rows": 2}]
)
def test_sessionize_ignores_duplicates_and_null_hits_in_normal_and_hot_sessions(
    spark, limits
):
    start_ts = at("2025-01-08 10:00")
    boundary_ts = at("2025-01-08 10:30")
    after_gap_ts = at("2025-01-08 11:00:00.000001")
    user_sessions = [(1, "a"), (None, "a"), (1, ""), (1, None), (2, "A")]
    hit_rows = [
        ("a", start_ts),
        ("a", start_ts),
        ("a", boundary_ts),
        ("a", after_gap_ts),
        ("", start_ts),
        ("A", None),
        (None, start_ts),
    ]
    channels_df = create_df(
        spark,
        USER_SESSION_CHANNEL,
        [
            (*user_session, channel)
            for user_session in user_sessions
            for channel in ("web", None)
        ],
    )
    visits_df = hits.sessionize_visits(
        channels_df, create_df(spark, SESSION_TIMESTAMP, 2 * hit_rows), **limits
    )
    assert to_multiset(visits_df) == {
        (1, 1, start_ts, boundary_ts, 3, 2): 1,
        (1, 2, after_gap_ts, after_gap_ts, 1, 1): 1,
        (None, 1, start_ts, boundary_ts, 2, 1): 1,
        (None, 2, after_gap_ts, after_gap_ts, 1, 1): 1,
    }


@pytest.mark.parametrize("instants", [1, 2000])
def test_hot_session_with_near_simultaneous_hits_bypasses_window(
    spark, monkeypatch, instants
):
    ts_col = expr(
        f"TIMESTAMP_NTZ '2025-01-08' + id % {instants} * INTERVAL 1 MICROSECOND"
    ).alias("ts")
    timestamps_df = spark.range(2010).select(
        when(col("id") < 2000, "flood").otherwise("calm").alias("session_id"), ts_col
    )
    channels_df = create_df(spark, USER_SESSION_CHANNEL, [(1, "flood", "web")])
    window_inputs = []
    original_cell_bursts = hits._cell_bursts
    monkeypatch.setattr(
        hits,
        "_cell_bursts",
        lambda df, gap: window_inputs.append(df) or original_cell_bursts(df, gap),
    )
    assert to_multiset(
        hits.sessionize_visits(channels_df, timestamps_df, busy_rows=100), "hits"
    ) == {(instants,): 1}
    assert to_multiset(window_inputs[0], "session_id") == {("calm",): 10}


def test_splitting_series_across_tasks_does_not_change_trainable_points(
    spark, settings, odd_dir
):
    settings(MANY_PARTITIONS_CONF)
    observations_df = series.build_observations(
        read_dataset(spark, odd_dir, PRICE_HISTORY)
    )
    assert to_multiset(
        series.trainable_points(observations_df, split=True)
    ) == to_multiset(series.trainable_points(observations_df))


def test_skew_join_splits_hot_session_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    session_id = (
        when(col("id") % 3 == 0, "busy")
        .otherwise(col("id").cast("string"))
        .alias("session_id")
    )
    ids_df = spark.range(150_000, numPartitions=8)
    channels_df = ids_df.select(
        xxhash64("id").alias("user_id"), session_id, lit("web").alias("channel")
    )
    timestamps_df = ids_df.select(
        session_id, timestamp_seconds("id").cast("timestamp_ntz").alias("ts")
    )
    per_session_df = (
        summarize(channels_df, timestamps_df)
        .groupBy("session_id")
        .agg(F.max("user_id"), F.max("session_week"))
    )
    assert len(per_session_df.collect()) == 100_001
    assert "skew=true" in get_physical_plan(per_session_df)


def test_summary_pushes_down_filters_and_aggregates_hits_before_shuffle(settings, raw):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(summarize(*raw))
    assert "PushedFilters: [IsNotNull(session_id), IsNotNull(ts)]" in plan
    assert "partial_min(ts" in plan and "Window" not in plan


def test_symbol_filter_is_pushed_down_to_response_scan(spark, settings, odd_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    validated_df = price_refresh.validate_symbols(
        ["AAA", "BBB"], read_dataset(spark, odd_dir, SERIES_RESPONSES)
    )
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(symbol, \[AAA,BBB\]\)",
        get_physical_plan(validated_df),
    )
    assert "Window" not in get_physical_plan(validated_df)


def test_response_validation_parses_valid_body_once_without_python_udfs(spark, odd_dir):
    plan = get_physical_plan(
        price_upsert.resolve_latest_bars(
            read_dataset(spark, odd_dir, SERIES_RESPONSES)
        ).bars()
    )
    assert len(re.findall(r"from_json\(StructField\(parts,[^#]*MapType", plan)) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        prices.price_moving_indicators,
        prices.price_exponential_averages,
        prices.price_drawdowns,
    ],
)
def test_indicators_read_three_columns_and_shuffle_once(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert (
        "ReadSchema: struct<symbol:string,trade_date:date,close_price:double>" in plan
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [prices.daily_top_movers, prices.latest_90_bars, sessions.weekly_top_users]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, odd_dir))
    )


def test_join_side_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(100).withColumn(
        "text", repeat(col("id").cast("string"), 1000)
    )
    assert "Broadcast" in get_physical_plan(
        spark.range(9).join(runtime.broadcast_if_small(lookup_df), "id")
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100_000)
    assert "Broadcast" not in get_physical_plan(
        spark.range(9).join(runtime.broadcast_if_small(lookup_df), "id")
    )


@pytest.mark.parametrize(
    "query", [jobs.session_raw_load, streams.stream_hourly_channel_activity]
)
def test_disabling_broadcast_does_not_change_results(
    spark, settings, monkeypatch, odd_dir, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert_matches_sql(query, query(spark, odd_dir), odd_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(fake_spark)
