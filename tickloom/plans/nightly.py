"""Orchestrate the nightly jobs in dependency order. Scheduling is left to the caller."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tickloom.operators.changes import stack
from tickloom.plans import (
    forecast,
    price_daily,
    price_refresh,
    price_upsert,
    session_load,
    session_summary,
)
from tickloom.plans.job_log import JobChain, JobLog
from tickloom.sources.quote_service import Symbols
from tickloom.tables import FINAL_PREDICTION, PUBLISHED_TABLES, SESSION_SUMMARY
from tickloom.warehouse import Warehouse


@dataclass(frozen=True)
class NightlyInputs:
    """Input data for the nightly jobs.

    Responses and downloads are numbered in ingestion order within a feed. Given a feed name, a job stores a bookmark
    and reads incrementally; otherwise it reads every row. With ``only_listed``, the upsert is restricted to
    ``symbols``, like the refresh.
    """

    symbols: Symbols
    responses: DataFrame
    downloads: DataFrame
    stage_folder: str
    response_feed: str | None = "landing"
    download_feed: str | None = "landing"
    only_listed: bool = False


def refresh_and_forecast(
    warehouse: Warehouse, symbols: Symbols, responses: DataFrame, run_id: str
) -> DataFrame:
    """Refresh the price history, then train and publish forecasts. Reuse ``run_id`` to resume an interrupted run."""
    JobLog(warehouse, run_id).complete(
        _build_forecast_chain(warehouse, symbols, responses)
    )
    return warehouse.read(FINAL_PREDICTION)


def load_and_summarize(
    warehouse: Warehouse, stage_folder: str, run_id: str
) -> DataFrame:
    """Load the staged session files, then rebuild the summary. Reuse ``run_id`` to resume an interrupted run."""
    JobLog(warehouse, run_id).complete(_build_session_chain(warehouse, stage_folder))
    return warehouse.read(SESSION_SUMMARY)


def run(
    warehouse: Warehouse, inputs: NightlyInputs, run_id: str, jobs: Collection[str] = ()
) -> DataFrame:
    """Run all jobs, or only the selected ``jobs``, and return the row count of every published table.

    A selected job's upstream jobs run first, unless they have already succeeded in this run. A failed job is
    retried once. If it fails again, its downstream jobs are blocked, the others finish and
    :class:`JobsFailedError` is raised. Rerun with the same ``run_id`` to resume the unfinished jobs.
    """
    upsert_kwargs = (
        {"symbols": inputs.symbols}
        if inputs.only_listed
        else {"feed": inputs.response_feed}
    )
    chains = [
        _build_session_chain(warehouse, inputs.stage_folder),
        _build_forecast_chain(warehouse, inputs.symbols, inputs.responses),
        {
            "price_upsert": lambda: price_upsert.run(
                warehouse, inputs.responses, **upsert_kwargs
            )
        },
        {
            "price_daily": lambda: price_daily.run(
                warehouse, inputs.downloads, feed=inputs.download_feed
            )
        },
    ]
    if unknown_jobs := set(jobs).difference(*chains):
        raise ValueError(
            f"Unknown jobs {sorted(unknown_jobs)}; choose from {[name for chain in chains for name in chain]}"
        )
    if jobs:
        chains = [_truncate_chain(chain, jobs) for chain in chains]
    JobLog(warehouse, run_id).complete(*chains)
    return count_published_rows(warehouse)


def count_published_rows(warehouse: Warehouse) -> DataFrame:
    """Return the layer and row count of each published table. Missing tables are created."""
    return stack(
        warehouse.table(spec)
        .read()
        .agg(count("*").alias("row_count"))
        .select(
            lit(spec.short_name).alias("table_name"),
            lit(spec.layer).alias("layer"),
            "row_count",
        )
        for spec in PUBLISHED_TABLES
    )


def _truncate_chain(chain: JobChain, jobs: Collection[str]) -> JobChain:
    """Truncate ``chain`` after its last job that is in ``jobs``. The result is empty if none match."""
    length = max(
        (position for position, name in enumerate(chain, 1) if name in jobs), default=0
    )
    return dict(islice(chain.items(), length))


def _build_forecast_chain(
    warehouse: Warehouse, symbols: Symbols, responses: DataFrame
) -> JobChain:
    return {
        "price_refresh": lambda: price_refresh.run(warehouse, symbols, responses),
        "forecast_train": lambda: forecast.train(warehouse),
        "forecast_predict": lambda: forecast.predict(warehouse),
    }


def _build_session_chain(warehouse: Warehouse, stage_folder: str) -> JobChain:
    return {
        "session_load": lambda: session_load.run(warehouse, stage_folder),
        "session_summary": lambda: session_summary.rebuild(warehouse),
    }
