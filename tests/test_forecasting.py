"""Tests for forecast models: a hand-calculated example, holdout accuracy, and data leakage."""

from collections import Counter
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, when

from tests.support import at, to_multiset, create_df
from tickloom.forecasting import drift, queries, series
from tickloom.plans import forecast
from tickloom.plans import queries as jobs
from tickloom.sources.datasets import dataset_path, read_dataset
from tickloom.tables import DECIMAL_PRICE_TYPE, PRICE_HISTORY
from tickloom.warehouse import TableSpec


def is_held_out():
    return (
        row_number().over(Window.partitionBy("symbol").orderBy(desc("trade_ts"))) <= 7
    )


def split_train_holdout(spark, data_dir):
    """Return each symbol's last training close and its final seven (holdout) closes, indexed by step."""
    history = (
        read_dataset(spark, data_dir, PRICE_HISTORY).toPandas().sort_values("trade_ts")
    )
    history["close"] = history["close_price"].astype(float)
    history["step_no"] = 7 - history.groupby("symbol").cumcount(ascending=False)
    last_train_close = history[history["step_no"] == 0].set_index("symbol")["close"]
    return (
        last_train_close,
        history[history["step_no"] > 0].set_index(["symbol", "step_no"])["close"],
    )


def compute_error_vs_naive(predictions, last_train_close, holdout) -> float:
    actual = holdout[
        list(zip(predictions["symbol"], predictions["step_no"]))
    ].to_numpy()
    forecasts = (
        predictions["forecast"].to_numpy(),
        last_train_close[predictions["symbol"]].to_numpy(),
    )
    model_error, naive_error = (
        np.median(np.abs(forecast[actual != 0] / actual[actual != 0] - 1))
        for forecast in forecasts
    )
    return model_error / naive_error


def test_baseline_matches_hand_calculated_example(spark):
    rows = [
        ("a", at(f"2024-10-{14 + day}"), value)
        for day, value in enumerate([10.0, 12.0, 11.0, 14.0, 15.0])
    ]
    rows += [
        ("a", None, 99.0),
        (None, at("2024-10-14"), 1.0),
        *(("b", ts, float("nan")) for _, ts, _ in rows),
    ]
    sales_df = create_df(spark, "shop string, day timestamp_ntz, sold double", rows)
    observations_df = series.build_observations(
        sales_df, series="shop", timestamp="day", target="sold"
    )
    assert to_multiset(
        series.validate_series(observations_df), "series", "verdict"
    ) == Counter([("a", "ok"), ("b", "not_finite")])
    steps = sorted(
        drift.predict(drift.fit(series.trainable_points(observations_df))).collect()
    )
    assert [step.ts.day for step in steps] == [21, 22, 23, 24, 25, 28, 29]
    assert steps[0][3:] == pytest.approx((16.25, 12.5076, 19.9924), abs=1e-4)
    assert steps[6][3:] == pytest.approx((23.75, 9.0639, 38.4361), abs=1e-4)


def test_published_table_matches_baseline_schema_dates_and_actuals(spark, odd_dir):
    published_df = jobs.forecast_publish(spark, odd_dir)
    baseline_df = jobs.union_actual_forecast(spark, odd_dir)
    assert published_df.dtypes == baseline_df.dtypes
    assert to_multiset(published_df, "symbol", "trade_ts", "actual") == to_multiset(
        baseline_df, "symbol", "trade_ts", "actual"
    )


def test_refresh_then_forecast_matches_running_jobs_sequentially(
    spark, odd_dir, tmp_path
):
    jobs.price_full_refresh(spark, odd_dir).write.parquet(
        dataset_path(str(tmp_path), PRICE_HISTORY)
    )
    assert to_multiset(jobs.refresh_then_forecast(spark, odd_dir)) == to_multiset(
        jobs.forecast_publish(spark, str(tmp_path))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_published_model_is_comparable_to_naive_and_meets_interval_coverage(
    spark, data_root, scale, tmp_path
):
    data_dir = str(data_root / scale)
    history_df = read_dataset(spark, data_dir, PRICE_HISTORY).withColumn(
        "held_out", is_held_out()
    )
    history_df.where("NOT held_out").write.parquet(
        dataset_path(str(tmp_path), PRICE_HISTORY)
    )
    last_train_close, holdout = split_train_holdout(spark, data_dir)

    result = (
        jobs.forecast_publish(spark, str(tmp_path))
        .where("actual IS NULL")
        .orderBy("trade_ts")
        .toPandas()
    )
    result = result[
        result["symbol"].isin(last_train_close.index)
        & (result.groupby("symbol").transform("size") == 7)
    ]
    result = result.assign(step_no=result.groupby("symbol").cumcount() + 1).join(
        holdout, on=["symbol", "step_no"]
    )
    assert compute_error_vs_naive(result, last_train_close, holdout) <= 1.1
    assert (
        result["close"].between(result["lower_bound"], result["upper_bound"]).mean()
        >= 0.9
    )


@pytest.mark.parametrize("model", ["volume", "traffic"])
def test_custom_column_model_is_comparable_to_naive_and_meets_interval_coverage(
    spark, warehouse, data_root, model
):
    published_df = jobs.forecast_chosen_columns(spark, str(data_root / "sf0.1")).where(
        col("model_name") == model
    )
    actuals = (
        published_df.select("series_id", "series_ts", "actual")
        .dropna()
        .toPandas()
        .sort_values("series_ts")
    )
    actuals["step_no"] = 7 - actuals.groupby("series_id").cumcount(ascending=False)
    assert (
        published_df.where("forecast IS NOT NULL").count()
        == 7 * (actuals.groupby("series_id").size() >= 3).sum()
    )

    # Reuse the job's own column names in different roles to check for name collisions.
    spec = TableSpec(
        "adhoc.renamed", {"ts": "string", "actual": "timestamp_ntz", "series": "double"}
    )
    warehouse.table(spec).replace(
        create_df(spark, spec, actuals[actuals["step_no"] <= 0].iloc[:, :3].values)
    )
    names = forecast.Names.of_model(model, spec.name)
    forecast.run(warehouse, names, roles=forecast.ColumnRoles(spec, *spec.columns))
    result = (
        warehouse.read_result(names.forecast)
        .withColumnRenamed("series", "series_id")
        .toPandas()
        .merge(actuals)
    )
    result = result[result["actual"] != 0]
    naive = result["series_id"].map(
        actuals[actuals["step_no"] == 0].set_index("series_id")["actual"]
    )
    assert (result["forecast"] / result["actual"] - 1).abs().median() <= 1.2 * (
        naive / result["actual"] - 1
    ).abs().median()
    assert (
        result["actual"].between(result["lower_bound"], result["upper_bound"]).mean()
        >= 0.9
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pooled_model_is_comparable_to_naive(spark, data_root, scale):
    result = queries.forecast_pooled_model(spark, str(data_root / scale)).toPandas()
    last_train_close, holdout = split_train_holdout(spark, str(data_root / scale))
    assert (
        result.join(holdout, on=["symbol", "step_no"])["close"]
        == result["actual"].astype(float)
    ).all()
    assert (
        np.isfinite(result["forecast"]).all()
        and (result["forecast"] != result["symbol"].map(last_train_close)).any()
    )
    assert compute_error_vs_naive(result, last_train_close, holdout) <= 1.1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_calibrated_intervals_meet_coverage_and_width_thresholds(
    spark, data_root, scale
):
    result = (
        queries.forecast_calibrated_intervals(spark, str(data_root / scale))
        .orderBy("step_no")
        .toPandas()
    )
    actual = result["actual"].astype(float)
    width = result["upper_bound"] - result["lower_bound"]
    assert (
        result["forecast"]
        == result["symbol"].map(split_train_holdout(spark, str(data_root / scale))[0])
    ).all()
    assert width.groupby(result["symbol"]).is_monotonic_increasing.all()
    assert actual.between(result["lower_bound"], result["upper_bound"]).mean() >= 0.9
    assert (width / result["forecast"]).median() <= 10 * (
        actual / result["forecast"] - 1
    ).abs().median()


@pytest.mark.parametrize(
    "query", [queries.forecast_pooled_model, queries.forecast_calibrated_intervals]
)
def test_holdout_closes_do_not_leak_into_forecasts(spark, odd_dir, tmp_path, query):
    modified_close = (
        when(is_held_out(), Decimal(777))
        .otherwise(col("close_price"))
        .cast(DECIMAL_PRICE_TYPE)
    )
    history_df = read_dataset(spark, odd_dir, PRICE_HISTORY).withColumn(
        "close_price", modified_close
    )
    history_df.write.parquet(dataset_path(str(tmp_path), PRICE_HISTORY))
    before, after = (
        query(spark, data_dir)
        .orderBy("symbol", "step_no")
        .toPandas()
        .select_dtypes("float")
        for data_dir in (odd_dir, str(tmp_path))
    )
    assert len(before) == 5 * 7 and np.isfinite(before).all(axis=None)
    np.testing.assert_allclose(before, after, rtol=1e-12)


def smooth(values, alpha, beta):
    level, trend, sse = values[0], 0.0, 0.0
    for value in values[1:]:
        error = value - (level + trend)
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        sse = sse + error**2
    return sse, level + 7 * trend


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_smoothing_fit_matches_brute_force_grid_search(
    spark, request, settings, folder
):
    data_dir = request.getfixturevalue(folder)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    history = (
        read_dataset(spark, data_dir, PRICE_HISTORY)
        .orderBy("trade_ts")
        .toPandas()
        .groupby("symbol")
    )
    closes = {
        symbol: group["close_price"].astype(float).tolist()
        for symbol, group in history
        if len(group) >= 10 and group["trade_ts"].is_unique
    }
    fits = queries.forecast_smoothing_fit(spark, data_dir).collect()
    assert sorted(fit[:2] for fit in fits) == sorted(
        (symbol, len(values)) for symbol, values in closes.items()
    )
    for fit in fits:
        values = closes[fit.symbol]
        assert (fit.sse, fit.forecast_7) == pytest.approx(
            smooth(values, fit.alpha, fit.beta)
        )
        assert fit.sse == pytest.approx(
            min(
                smooth(values, a / 10, b / 10)[0]
                for a, b in product(range(11), repeat=2)
            )
        )


def test_published_metrics_match_values_recomputed_from_forecasts(spark, odd_dir):
    train_df = (
        read_dataset(spark, odd_dir, PRICE_HISTORY)
        .withColumn("held_out", is_held_out())
        .where("NOT held_out")
    )
    result = drift.predict(
        drift.fit(
            series.trainable_points(series.build_observations(train_df)), drift.cautious
        )
    ).toPandas()
    result = result.join(
        split_train_holdout(spark, odd_dir)[1], on=["series", "step_no"]
    )
    distance_to_interval = (
        result["close"]
        - result["close"].clip(result["lower_bound"], result["upper_bound"])
    ).abs()
    result["mae"] = (result["close"] - result["forecast"]).abs()
    result["interval_score"] = (
        result["upper_bound"] - result["lower_bound"] + 40 * distance_to_interval
    )
    columns = ["mae", "interval_score"]
    metrics = queries.forecast_metrics(spark, odd_dir).orderBy("symbol").toPandas()
    np.testing.assert_allclose(
        metrics[columns], result.groupby("series")[columns].mean(), atol=1e-9
    )
