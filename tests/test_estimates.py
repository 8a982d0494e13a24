"""Validate approximate and model-based results against exact values computed with pandas."""

from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, avg, col, explode, expr, lit

from tests.odd_rows import days
from tests.support import at, connect_duckdb, create_df
from tickloom import runtime
from tickloom.plans.queries import session_summary
from tickloom.prices import clusters, splits, twins
from tickloom.prices import queries as prices
from tickloom.prices.bars import compute_daily_returns
from tickloom.sessions import audiences, comebacks, hits, traffic
from tickloom.sessions import queries as sessions
from tickloom.sessions.summary import summarize
from tickloom.sources.datasets import read_dataset
from tickloom.statements import build_statement
from tickloom.tables import SESSION_TIMESTAMP, STOCK_DATA, USER_SESSION_CHANNEL

RETURNS_SCHEMA = "symbol string, trade_date date, daily_return double"


@pytest.fixture(params=["odd", "sf0.01", "sf0.1"])
def data_dir(request, odd_dir, data_root) -> str:
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def run_reference_sql(query, data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(build_statement(query)).df()


def pivot_returns(returns_df) -> pd.DataFrame:
    return returns_df.toPandas().pivot(
        index="trade_date", columns="symbol", values="daily_return"
    )


def create_returns_df(spark, series: dict[str, np.ndarray]):
    rows = [
        (symbol, day, value)
        for symbol, values in series.items()
        for day, value in zip(days(len(values)), values)
    ]
    return create_df(
        spark, RETURNS_SCHEMA, [row for row in rows if not np.isnan(row[2])]
    )


def check_correlated_pairs(pairs_df, returns_df) -> int:
    matrix = pivot_returns(returns_df)
    correlations = matrix.corr(min_periods=60).rename_axis(index="other").stack()
    expected_pairs = {
        (a, b) for a, b in correlations[correlations >= 0.95].index if a < b
    }
    rows = pairs_df.collect()
    assert (
        len({row[:2] for row in rows} & expected_pairs)
        == len(rows)
        >= 0.9 * len(expected_pairs)
    )
    for a, b, common_days, correlation in rows:
        assert (common_days, correlation) == pytest.approx(
            (len(matrix[[a, b]].dropna()), correlations[a, b])
        )
    return len(rows)


def test_correlated_pairs_have_no_false_positives_and_high_recall(spark, data_dir):
    check_correlated_pairs(
        prices.approx_twin_symbols(spark, data_dir),
        compute_daily_returns(read_dataset(spark, data_dir, STOCK_DATA)),
    )


@pytest.mark.parametrize(
    "kind", ["short overlap", "missing days", "sparse", "shared jump", "copies"]
)
def test_finds_correlated_pairs_in_edge_cases(spark, kind):
    rng = np.random.default_rng(8)
    series = {"flat": np.zeros(700), "flat too": np.zeros(700)}
    for index in range(40):
        base = rng.normal(0, 0.02, 700)
        correlated = base + rng.normal(0, 0.006, 700)
        match kind:
            case "short overlap":
                start = rng.integers(600)
                base[start + 62 :], correlated[:start] = np.nan, np.nan
            case "missing days":
                base[rng.random(700) < 0.1], correlated[rng.random(700) < 0.1] = (
                    np.nan,
                    np.nan,
                )
            case "sparse":
                base[np.arange(700) % 7 > 0] = correlated[np.arange(700) % 7 > 0] = (
                    np.nan
                )
            case "shared jump":
                correlated = rng.normal(0, 0.02, 700)
                base[index] = correlated[index] = 9
            case "copies":
                series |= {f"{index} copy {copy}": base for copy in range(index % 4)}
        series |= {f"{index} base": base, f"{index} twin": correlated}
    returns_df = create_returns_df(spark, series)
    assert (
        check_correlated_pairs(twins.find_correlated_pairs(returns_df), returns_df)
        >= 25
    )


@pytest.mark.parametrize("weekdays", [[0], [0, 3]], ids=["weekly", "twice weekly"])
def test_finds_thinly_traded_correlated_pairs_with_different_listing_dates(
    spark, weekdays
):
    rng, series = np.random.default_rng(11), {}
    trading_days = np.flatnonzero(np.isin(np.arange(2000) % 7, weekdays))
    for index in range(40):
        base, correlated = np.full((2, 2000), np.nan)
        common_days = trading_days[rng.integers(100, 200) :][:62]
        base[trading_days] = rng.normal(0, 0.02, len(trading_days))
        correlated[common_days] = base[common_days] + rng.normal(0, 0.005, 62)
        series |= {f"{index} base": base, f"{index} twin": correlated}
    returns_df = create_returns_df(spark, series)
    assert (
        check_correlated_pairs(twins.find_correlated_pairs(returns_df), returns_df)
        >= 35
    )


def test_finds_all_near_duplicate_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(twins, "TILE_SYMBOLS", 4)
    rng = np.random.default_rng(12)
    base = rng.normal(size=80)
    returns_df = create_returns_df(
        spark, {f"s{index}": base + rng.normal(0, 1e-6, 80) for index in range(30)}
    )
    assert (
        check_correlated_pairs(twins.find_correlated_pairs(returns_df), returns_df)
        == 30 * 29 // 2
    )


def test_finds_correlated_pairs_without_auto_broadcast_joins(
    spark, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(twins, "TILE_SYMBOLS", 4)
    rng = np.random.default_rng(13)
    base = rng.normal(size=80)
    series = {f"s{index}": base + rng.normal(0, 0.01, 80) for index in range(8)}
    returns_df = create_returns_df(
        spark, series | {"copy": series["s0"], "other": rng.normal(size=80)}
    )
    materialized_dfs = []
    monkeypatch.setattr(
        twins,
        "write_and_reread",
        lambda df: materialized_dfs.append(df) or runtime.write_and_reread(df),
    )
    pairs_df = twins.find_correlated_pairs(returns_df)
    assert check_correlated_pairs(pairs_df, returns_df) == 9 * 8 // 2
    for df in [*materialized_dfs, pairs_df]:
        df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_finds_correlated_pairs_across_multiple_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(twins, "CELL_SYMBOLS", 16)
    monkeypatch.setattr(twins, "BLOCK_RETURNS", 3000)
    rng, series = np.random.default_rng(14), {}
    for index in range(40):
        base = rng.normal(0, 0.02, 100)
        series |= {
            f"{index} base": base,
            f"{index} twin": base + rng.normal(0, 0.005, 100),
        }
    returns_df = create_returns_df(spark, series)
    assert twins.Hashing.for_size(len(series), twins.MIN_CORRELATION).cells > 1
    expected_count = np.triu(
        np.corrcoef(list(series.values())) >= twins.MIN_CORRELATION, 1
    ).sum()
    assert (
        check_correlated_pairs(twins.find_correlated_pairs(returns_df), returns_df)
        == expected_count
        == 39
    )


def test_large_bucket_yields_candidate_pairs_unless_dominated_by_near_duplicates():
    sketches = np.random.default_rng(15).integers(
        -(2**63), 2**63, (twins.SKETCH_WORDS, 500)
    )
    sketches[:, 400] = sketches[:, 7]
    single_bucket = np.zeros((1, twins.SKETCH_WORDS), np.int64)
    assert [
        list(pairs)
        for pairs in twins._find_bucket_pairs(sketches, single_bucket, 41, 64)
    ] == [[7 * 500 + 400], []]
    assert [
        list(pairs)
        for pairs in twins._find_bucket_pairs(sketches & 3, single_bucket, 41, 64)
    ] == [[], list(range(500))]


def test_pair_correlation_uses_only_common_days(spark):
    base = np.random.default_rng(16).normal(0, 0.02, 200)
    series = {
        symbol: np.r_[first, base]
        for symbol, first in {"a": 0.01, "b": np.nan, "c": np.inf, None: 0.02}.items()
    }
    pairs = twins.find_correlated_pairs(create_returns_df(spark, series)).collect()
    assert sorted(map(tuple, pairs)) == [
        ("a", "b", 200, pytest.approx(1)),
        ("b", "c", 200, pytest.approx(1)),
    ]


def test_clusters_are_balanced_and_internally_correlated(spark, data_dir):
    matrix = pivot_returns(
        compute_daily_returns(read_dataset(spark, data_dir, STOCK_DATA))
    )
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.nunique() > 1)]
    result = prices.symbol_clusters(spark, data_dir).toPandas().set_index("symbol")
    assert result["return_count"].to_dict() == matrix.count().to_dict()
    labels = result["cluster_no"][matrix.columns].to_numpy()
    assert set(labels) <= set(range(8))
    if len(labels) >= 40:
        pairs = np.triu_indices(len(labels), 1)
        correlations = matrix.corr(min_periods=30).to_numpy()
        same_cluster = labels[pairs[0]] == labels[pairs[1]]
        assert (
            np.nanmean(correlations[pairs][same_cluster])
            >= np.nanmean(correlations[pairs]) + 0.1
        )
        assert np.bincount(labels).max() <= len(labels) / 2


def test_oversized_cluster_is_split_by_returns_not_symbol_names(spark):
    rng = np.random.default_rng(9)
    base, factor = rng.normal(size=(2, 400))
    series = {f"other {index}": rng.normal(size=400) for index in range(12)}
    for index, loading in enumerate(np.linspace(-0.1, 0.1, 30)):
        series |= dict.fromkeys(
            [f"a{index:02d}", f"b{index:02d}"], base + loading * factor
        )
    labels = dict(
        clusters.cluster_symbols(create_returns_df(spark, series))
        .select("symbol", "cluster_no")
        .collect()
    )
    originals, copies = (
        [labels[f"{prefix}{index:02d}"] for index in range(30)] for prefix in "ab"
    )
    assert originals == copies
    assert np.count_nonzero(np.diff(originals)) == len(set(originals)) - 1
    assert np.bincount(list(labels.values())).max() <= len(series) / 2


def test_identical_returns_always_share_a_cluster(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=80)
    series = {
        f"s{index}": base if index < 50 else rng.normal(size=80) for index in range(60)
    }
    labels = dict(
        clusters.cluster_symbols(create_returns_df(spark, series))
        .select("symbol", "cluster_no")
        .collect()
    )
    assert len({labels[f"s{index}"] for index in range(50)}) == 1


def test_adjusts_for_stock_splits_but_not_bad_ticks(spark):
    closes = [100.0, 101.0, 100.0, 25.5, 25.0, 25.0, 2.5, 25.0, 25.0, 25.0]
    bars_df = create_df(
        spark,
        "symbol string, trade_date date, close_price double",
        zip("A" * 10, days(10), closes),
    )
    rows = splits.adjust_for_splits(bars_df).orderBy("trade_date").collect()
    assert [row.adjusted_close for row in rows] == [25.0, 25.25, 25.0, *closes[3:]]


def test_stock_split_on_latest_bar_is_provisional(spark):
    closes = [100.0, 101.0, 100.0, 100.0, 25.0]
    bars_df = create_df(
        spark,
        "symbol string, trade_date date, close_price double",
        zip("A" * 5, days(5), closes),
    )
    rows = splits.adjust_for_splits(bars_df).orderBy("trade_date").collect()
    assert [row[3:] for row in rows[-2:]] == [(None, 25.0, False), (4.0, 25.0, True)]


def test_active_user_estimates(spark, data_dir):
    active_users_sql = f"""
        SELECT grain, CAST(date_trunc(grain, session_timestamp) AS DATE), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({build_statement(session_summary)})) GROUP BY ALL
    """
    expected = {
        (grain, start): users
        for grain, start, users in connect_duckdb(data_dir)
        .sql(active_users_sql)
        .fetchall()
    }
    estimates = {
        row[:2]: row.active_users
        for row in sessions.approx_active_users_rollup(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.03, abs=1)


def check_overlap(overlap_df, channels_df) -> None:
    users = channels_df.toPandas().groupby("channel")["user_id"].agg(set)
    rows = sorted(overlap_df.collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(users.index), 2))
    for a, b, approx_union, approx_intersection in rows:
        union = len(users[a] | users[b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, len(users[a] & users[b])), abs=0.03 * union
        )


def test_channel_overlap_estimates(spark, data_dir):
    check_overlap(
        sessions.approx_channel_overlap(spark, data_dir),
        read_dataset(spark, data_dir, USER_SESSION_CHANNEL),
    )


def test_channel_overlap_beyond_sketch_capacity(spark):
    users_df = spark.range(300_000).select(
        col("id").alias("user_id"), explode(lit([2, 3, 1000])).alias("every")
    )
    channels_df = users_df.where("user_id % every = 0").select(
        "user_id", col("every").cast("string").alias("channel")
    )
    check_overlap(audiences.estimate_channel_overlap(channels_df), channels_df)


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    durations_sql = f"""
        SELECT CAST(date_trunc('week', first_ts) AS TIMESTAMP), list(duration_micros)
        FROM ({build_statement(sessions.session_durations)}) GROUP BY ALL
    """
    durations_by_week = {
        week: np.array(values)
        for week, values in connect_duckdb(data_dir).sql(durations_sql).fetchall()
    }
    rows = sessions.approx_duration_quantiles(spark, data_dir).toArrow().to_pylist()
    expected_counts = {week: len(values) for week, values in durations_by_week.items()}
    assert {row["session_week"]: row["sessions"] for row in rows} == expected_counts
    for row in rows:
        values = durations_by_week[row["session_week"]]
        for name, quantile in hits.DURATION_QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.002 and (
                values <= row[name]
            ).mean() >= quantile - 0.002


def test_duration_quantiles_beyond_sketch_capacity_and_double_precision(spark):
    monday = expr("TIMESTAMP_NTZ '2025-01-06 00:00:00'")
    count = 200_000
    endpoints = explode(
        array(monday, monday + expr("INTERVAL 1 MICROSECOND") * col("id"))
    )
    short_sessions_df = spark.range(count).select(col("id").cast("string"), endpoints)
    first = at("0001-01-01")
    last = at("9999-12-31 23:59:59.999999")
    long_session_df = create_df(
        spark, SESSION_TIMESTAMP, [("endless", first), ("endless", last)]
    )
    quantiles_df = hits.estimate_duration_quantiles(
        long_session_df.union(short_sessions_df)
    )
    oldest_week, high_volume_week = (
        quantiles_df.orderBy("session_week").drop("session_week").collect()
    )
    assert oldest_week.p50_micros == (last - first) // timedelta(microseconds=1)
    assert high_volume_week[1:] == pytest.approx(
        (0.5 * count, 0.9 * count, 0.99 * count), abs=0.002 * count
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_traffic_forecast_beats_seasonal_naive_and_meets_interval_coverage(
    spark, data_root, scale
):
    summary = run_reference_sql(session_summary, str(data_root / scale))
    counts = summary.groupby(["channel", summary["session_timestamp"].dt.date])[
        "session_id"
    ].nunique()
    first_day = summary["session_timestamp"].max().date() - timedelta(days=6)
    history_days = (
        counts[counts.index.get_level_values(1) < first_day].groupby("channel").size()
    )
    keys = [
        (channel, day)
        for channel in history_days[history_days >= 28].index
        for day in days(7, first_day)
    ]

    forecast_df = sessions.channel_traffic_forecast(spark, str(data_root / scale))
    result = forecast_df.orderBy("channel", "session_date").toPandas()
    assert list(zip(result["channel"], result["session_date"])) == keys
    assert list(result["actual"]) == [counts.get(key, 0) for key in keys]
    seasonal_naive = [
        counts.get((channel, day - timedelta(days=7)), 0) for channel, day in keys
    ]
    assert (result["forecast"] - result["actual"]).abs().sum() <= (
        result["actual"] - seasonal_naive
    ).abs().sum()
    assert (
        result["actual"].between(result["lower_bound"], result["upper_bound"]).mean()
        >= 0.9
    )
    assert (
        result["forecast"].between(result["lower_bound"], result["upper_bound"]).all()
        and (result["lower_bound"] >= 0).all()
    )


def test_traffic_forecast_excludes_holdout_week_and_handles_inactive_channel(spark):
    calendar = days(200)
    rows = [("steady", day, 50) for day in calendar[:-7]] + [
        ("steady", day, 9000) for day in calendar[-7:]
    ]
    rows += [
        (channel, day, 5)
        for channel, count in (("dead", 28), ("young", 27), (None, 99))
        for day in calendar[:count]
    ]
    counts_df = create_df(spark, "channel string, day date, sessions bigint", rows)
    result = traffic.forecast_week(counts_df, calendar[-7]).toPandas()
    assert result.groupby("channel")["forecast"].sum().to_dict() == pytest.approx(
        {"steady": 350, "dead": 0}
    )


def test_traffic_forecast_training_includes_oldest_week(spark):
    calendar = days(200)

    def compute_forecasts(first_day_count: int) -> list[float]:
        rows = [
            ("web", day, first_day_count if day == calendar[0] else 50)
            for day in calendar
        ]
        counts_df = create_df(spark, "channel string, day date, sessions bigint", rows)
        return sorted(
            row.forecast
            for row in traffic.forecast_week(counts_df, calendar[-7]).collect()
        )

    assert compute_forecasts(5000)[-1] > compute_forecasts(50)[-1] + 1


@pytest.mark.parametrize("daily_size", [20, 2_000, 200_000])
def test_traffic_forecast_tracks_growth_at_any_scale(spark, daily_size):
    rng = np.random.default_rng(10)
    calendar = days(140)
    growth = np.linspace(1, 2, 140)
    weekly_pattern = np.tile([1] * 5 + [0.5] * 2, 20)
    rates = daily_size * np.outer(rng.uniform(0.2, 1, 30), growth * weekly_pattern)
    observed = rng.poisson(rates)
    rows = [
        (f"{channel:02d}", day, int(count))
        for channel, row in enumerate(observed)
        for day, count in zip(calendar, row)
    ]
    counts_df = create_df(spark, "channel string, day date, sessions bigint", rows)
    result = (
        traffic.forecast_week(counts_df, calendar[-7])
        .orderBy("channel", "day")
        .toPandas()
    )
    actual = pd.Series(observed[:, -7:].ravel())
    assert (result["forecast"] - actual).abs().sum() <= 1.02 * (
        actual - observed[:, -14:-7].ravel()
    ).abs().sum()
    assert actual.between(result["lower_bound"], result["upper_bound"]).mean() >= 0.9


def test_return_scores_meet_auc_and_calibration_thresholds(spark, data_dir):
    summary = run_reference_sql(session_summary, data_dir)
    is_last_week = summary["session_week"] == summary["session_week"].max()
    known_users = set(summary["user_id"][~is_last_week])
    last_week_users = set(summary["user_id"][is_last_week])
    scores = sessions.user_return_scores(spark, data_dir).toPandas()
    returned = scores["came_back"]
    probability = scores["probability"]
    assert sorted(zip(scores["user_id"], returned)) == sorted(
        (user, user in last_week_users) for user in known_users
    )
    assert probability.between(0, 1).all()
    if len(scores) >= 500:
        roc_auc = (probability.rank()[returned].mean() - (returned.sum() + 1) / 2) / (
            ~returned
        ).sum()
        assert roc_auc >= 0.8
        assert probability.mean() == pytest.approx(returned.mean(), abs=0.07)


def test_target_week_does_not_leak_into_return_scores(spark, sample_dir):
    raw_dfs = [
        read_dataset(spark, sample_dir, spec)
        for spec in (USER_SESSION_CHANNEL, SESSION_TIMESTAMP)
    ]
    active_days_df = comebacks.get_relative_active_days(summarize(*raw_dfs))
    with_target_week, without_target_week = (
        dict(
            comebacks.score(comebacks.train(df), df)
            .select("user_id", "probability")
            .collect()
        )
        for df in (active_days_df, active_days_df.where("day_no < 0"))
    )
    assert with_target_week == pytest.approx(without_target_week, rel=1e-9)


def test_return_scores_use_requested_training_window(spark):
    rows = [
        (user, day)
        for user in range(40)
        for day in range(-70, 0, 7)
        if day < -14 or user % 8 == 0
    ]
    active_days_df = create_df(spark, "user_id bigint, day_no int", rows)
    short_window_mean, long_window_mean = (
        comebacks.score(comebacks.train(active_days_df, weeks), active_days_df)
        .agg(avg("probability"))
        .first()[0]
        for weeks in (1, 8)
    )
    assert short_window_mean != pytest.approx(long_window_mean, rel=0.05)
