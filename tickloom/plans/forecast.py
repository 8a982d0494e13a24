"""Train a model for each series in a table, generate forecasts, and publish history and forecasts as one table.

By default the series are the symbols' closing prices. Use :class:`ColumnRoles` to select another table and columns.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.forecasting import drift, evaluation, series
from tickloom.forecasting.series import CONFIDENCE_LEVEL, FORECAST_PERIODS
from tickloom.functions.text import strip_quotes
from tickloom.operators.changes import stack
from tickloom.operators.ordered import apply_with_skew_handling
from tickloom.runtime import run_in_parallel, materialize
from tickloom.tables import FINAL_PREDICTION, PRICE_HISTORY
from tickloom.warehouse import TableSpec, Warehouse, loads
from tickloom.warehouse.spec import quote_name

MODEL = TableSpec("analytics.price_model", drift.MODEL_COLUMNS, key=("series",))
ACTUAL_COLUMNS = ("symbol", "trade_ts", "actual")


@dataclass(frozen=True)
class ColumnRoles:
    """The input table spec and the names of its series ID, time and target columns."""

    table: TableSpec = PRICE_HISTORY
    series: str = "symbol"
    time: str = "trade_ts"
    target: str = "close_price"

    def named(self, rows: DataFrame) -> DataFrame:
        """Select the series ID, time and target columns, cast and renamed to match the final table."""
        series_id, time, target = (
            col(quote_name(name)) for name in (self.series, self.time, self.target)
        )
        return rows.select(
            series_id.cast("string"), time.cast("timestamp_ntz"), target
        ).toDF(*ACTUAL_COLUMNS)

    def final_table(self) -> TableSpec:
        """Return the final table spec, using the target column's data type for ``actual``."""
        type_override = {"actual": self.table.columns[self.target]}
        return replace(
            FINAL_PREDICTION, columns={**FINAL_PREDICTION.columns, **type_override}
        )


@dataclass(frozen=True)
class Names:
    """Names of the tables and the view that the job reads and writes."""

    history: str = PRICE_HISTORY.name
    training_view: str = "adhoc.training_view"
    model: str = MODEL.name
    forecast: str = "adhoc.price_forecast"
    final: str = FINAL_PREDICTION.name

    @classmethod
    def of_model(cls, model: str, history: str) -> Self:
        """Build model-specific table and view names so that multiple models can coexist."""
        templates = (
            "adhoc.{}_training_view",
            "analytics.{}_model",
            "adhoc.{}_forecast",
            "analytics.{}_prediction",
        )
        return cls(history, *[template.format(model) for template in templates])


@dataclass(frozen=True)
class TrainingResult:
    """The stored model, its holdout metrics, and the skipped series with their skip reasons."""

    model: DataFrame
    metrics: DataFrame
    skipped: DataFrame


def train(
    warehouse: Warehouse,
    names: Names = Names(),
    method: drift.ForecastMethod = drift.cautious,
    on_error: series.OnError = "skip",
    periods: int = FORECAST_PERIODS,
    level: float = CONFIDENCE_LEVEL,
    roles: ColumnRoles = ColumnRoles(),
) -> TrainingResult:
    """Fit the model on the training view and save it to ``names.model``, overwriting the previous model."""
    columns = (roles.time, roles.target, roles.series)
    training_df = warehouse.replace_view(
        names.training_view, roles.table.named(names.history), columns
    )
    observations_df = materialize(
        series.build_observations(roles.named(training_df), *ACTUAL_COLUMNS)
    )
    points_df = materialize(
        apply_with_skew_handling(
            observations_df,
            "series",
            partial(series.trainable_points, on_error=on_error),
        )
    )
    holdout_metrics_df = evaluation.compute_holdout_metrics(
        points_df, method, periods, level
    )
    model_table = warehouse.table(MODEL, names.model)
    _, metrics_df, skipped_df = run_in_parallel(
        warehouse.spark,
        lambda: loads.full_refresh(model_table, drift.fit(points_df, method)),
        lambda: warehouse.report(names.model, "metrics", holdout_metrics_df),
        lambda: warehouse.report(
            names.model,
            "skipped",
            series.validate_series(observations_df).filter(col("verdict") != "ok"),
        ),
    )
    return TrainingResult(model_table.read(), metrics_df, skipped_df)


def union_history_and_forecasts(
    history_df: DataFrame, forecasts_df: DataFrame, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Union all historical actuals with the forecasts, filling missing columns with nulls."""
    future_df = forecasts_df.select(
        strip_quotes("series").alias("symbol"),
        col("ts").alias("trade_ts"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )
    return stack([roles.named(history_df), future_df])


def predict(
    warehouse: Warehouse,
    names: Names = Names(),
    periods: int = FORECAST_PERIODS,
    level: float = CONFIDENCE_LEVEL,
    roles: ColumnRoles = ColumnRoles(),
) -> DataFrame:
    """Forecast from the stored model without retraining, and overwrite the forecast table and the final table."""
    model_table = warehouse.table(MODEL, names.model)
    if not model_table.last_write_no():
        raise ValueError(f"The model {names.model} has not been trained yet")
    forecasts_df = warehouse.replace_from_query(
        names.forecast, drift.predict(model_table.read(), periods, level)
    )
    final_table = warehouse.table(roles.final_table(), names.final)
    loads.full_refresh(
        final_table,
        union_history_and_forecasts(
            warehouse.read(roles.table, names.history), forecasts_df, roles
        ),
    )
    return final_table.read()


def run(
    warehouse: Warehouse,
    names: Names = Names(),
    periods: int = FORECAST_PERIODS,
    level: float = CONFIDENCE_LEVEL,
    roles: ColumnRoles = ColumnRoles(),
) -> DataFrame:
    """Train the model, generate forecasts, and return the final table."""
    train(warehouse, names, periods=periods, level=level, roles=roles)
    return predict(warehouse, names, periods, level, roles)
