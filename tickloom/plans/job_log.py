"""Track job outcomes per run so that an interrupted run can resume."""

import logging
import threading
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.runtime import run_in_parallel
from tickloom.warehouse import TableSpec, Warehouse, loads

JOB_RUNS = TableSpec(
    "ops.job_runs",
    {
        "run_id": "string",
        "job": "string",
        "attempt": "bigint",
        "outcome": "string",
        "detail": "string",
        "ended_at": "timestamp_ntz",
    },
    by_load=True,
)
MAX_ATTEMPTS = 2

# Jobs keyed by name, in dependency order: each depends on the previous one.
JobChain = Mapping[str, Callable[[], object]]

log = logging.getLogger(__name__)


class JobsFailedError(RuntimeError):
    """One or more jobs failed after a retry. Jobs that do not depend on them have finished."""


class JobLog:
    """The job outcomes of one run. Jobs must be idempotent, as a run may be interrupted before an outcome is logged."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.run_id = run_id
        self._table = warehouse.table(JOB_RUNS)
        self._one_writer = threading.Lock()

    def outcomes(self) -> DataFrame:
        """Return one row per attempt: ``succeeded``, ``failed``, or ``blocked`` by an upstream failure."""
        return self._table.read().filter(col("run_id") == self.run_id)

    def complete(self, *chains: JobChain) -> None:
        """Run the chains in parallel, executing each in order from its first job that has not yet succeeded.

        Downstream jobs are rerun even if they previously succeeded, because their input is about to change.
        """
        succeeded_jobs = {
            row.job
            for row in self.outcomes()
            .filter(col("outcome") == "succeeded")
            .select("job")
            .collect()
        }
        pending_chains = [
            {
                name: chain[name]
                for name in dropwhile(succeeded_jobs.__contains__, chain)
            }
            for chain in chains
        ]
        failures = run_in_parallel(
            self._table.spark,
            *[lambda chain=chain: self._run_chain(chain) for chain in pending_chains],
        )
        if errors := dict(failure for failure in failures if failure):
            raise JobsFailedError(
                f"Run {self.run_id}: {', '.join(errors)} failed"
            ) from next(iter(errors.values()))

    def _run_chain(self, chain: JobChain) -> tuple[str, Exception] | None:
        failure = None
        for name, job in chain.items():
            if failure:
                self._record(name, 0, "blocked", f"{failure[0]} failed")
            elif error := self._run_job(name, job):
                failure = name, error
        return failure

    def _run_job(self, name: str, job: Callable[[], object]) -> Exception | None:
        last_error = None
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                job()
            except Exception as error:
                log.exception("Attempt %d at %s failed", attempt, name)
                self._record(
                    name, attempt, "failed", f"{type(error).__name__}: {error}"
                )
                last_error = error
            else:
                self._record(name, attempt, "succeeded")
                return None
        return last_error

    def _record(
        self, job_name: str, attempt: int, outcome: str, detail: str = ""
    ) -> None:
        values = (
            self.run_id,
            job_name,
            attempt,
            outcome,
            detail,
            datetime.now(UTC).replace(tzinfo=None).isoformat(),
        )
        record_df = self._table.spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(JOB_RUNS.columns, values))])
        )
        with self._one_writer:
            loads.append(self._table, record_df)
