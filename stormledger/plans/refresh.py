"""The resumable daily pipeline from the city list to the warehouse."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.fetching import ForecastService
from stormledger.plans import load, refine
from stormledger.plans.extract import extract
from stormledger.session import create_small_df
from stormledger.sources.layers import Lake
from stormledger.sources.ledger import RunLedger, StageOutcome
from stormledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("extract", "clean", "score", "dimensions", "facts")

Stage = Callable[[list[date]], Mapping[date, StageOutcome]]

_COUNT_FIELDS = ("bronze_rows", "fetch_failures", "silver_rows")


class RefreshPipeline:
    """Orchestrates the pipeline stages, recording each run's completed stages in the lake's ledger.

    A stage reads only runs whose upstream stages are in the ledger, so partial output is never consumed and
    any stage is safe to rerun. To resume after an interruption, call again: completed stages are skipped. A run
    that fails the quality gate or is rejected by the warehouse ends with a ``problem``, while the others continue.
    """

    def __init__(
        self,
        lake: Lake,
        warehouse: Warehouse,
        retries: int = 2,
        retry_seconds: float = 0,
    ):
        self.lake, self.warehouse = lake, warehouse
        self.retries = retries
        self.retry_seconds = retry_seconds
        self.ledger = RunLedger(lake.spark, f"{lake.root}/ledger")

    def run(
        self,
        locations: DataFrame,
        service: ForecastService,
        runs: Sequence[date],
        until: str = "facts",
    ) -> None:
        """Fetch, clean, score and load the given runs and any pending ones, stopping after stage ``until``."""
        fetch = partial(extract, self.lake, locations, service)
        self._run_stages(
            sorted({*runs, *self.ledger.runs()}), fetch, self.lake.bronze.read, until
        )

    def run_fetched(self, bronze_df: DataFrame, delivery_id: int) -> None:
        """Clean, score and load complete Bronze runs that were fetched externally.

        Late-arriving rows for a run that finished under a different delivery id are written to ``lake.late_rows``.
        """
        row_counts = dict(bronze_df.groupBy("run_date").count().collect())
        finished_runs = [
            run for run in sorted(row_counts) if self.status(run) != "pending"
        ]
        if late_runs := [
            run
            for run in finished_runs
            if self.ledger.stages(run)["extract"].get("delivery") != delivery_id
        ]:
            late_layer = self.lake.late_rows(delivery_id)
            late_layer.write(bronze_df.filter(F.col("run_date").isin(late_runs)))
            log.warning(
                "%d runs have already ended; their late rows go to %s",
                len(late_runs),
                late_layer.path,
            )
        self._run_stages(
            sorted(row_counts),
            fetch=lambda pending_runs: {
                run: {"bronze_rows": row_counts[run], "delivery": delivery_id}
                for run in pending_runs
            },
            read_bronze=lambda pending_runs: bronze_df.filter(
                F.col("run_date").isin(pending_runs)
            ),
        )

    def status(self, run: date) -> str:
        """Return the run's status: 'loaded', 'failed_quality', 'refused', or 'pending' if it hasn't finished."""
        stages = self.ledger.stages(run)
        if "problem" in stages.get("clean", {}):
            return "failed_quality"
        if "problem" in stages.get("dimensions", {}):
            return "refused"
        return "loaded" if "facts" in stages else "pending"

    def report(self) -> DataFrame:
        """Return each run's status and row counts, including how many of its facts are still current."""
        current_fact_counts = dict(
            self.warehouse.facts.read().groupBy("run_date").count().collect()
        )
        rows = []
        for run in self.ledger.runs():
            outcomes = self.ledger.stages(run).values()
            counts = (
                sum(outcome.get(name, 0) for outcome in outcomes)
                for name in _COUNT_FIELDS
            )
            rows.append(
                (run, self.status(run), *counts, current_fact_counts.get(run, 0))
            )
        counts_ddl = ", ".join(
            f"{name} long" for name in (*_COUNT_FIELDS, "facts_current")
        )
        return create_small_df(
            self.lake.spark, rows, f"run_date date, status string, {counts_ddl}"
        )

    def _run_stages(
        self,
        runs: list[date],
        fetch: Stage,
        read_bronze: Callable[[list[date]], DataFrame],
        until: str = "facts",
    ) -> None:
        handlers: dict[str, Stage] = {
            "extract": fetch,
            "clean": lambda pending_runs: self._clean(
                read_bronze(pending_runs), pending_runs
            ),
            "score": self._score,
            "dimensions": self._store_dimensions,
            "facts": self._store_facts,
        }
        for stage in STAGES[: STAGES.index(until) + 1]:
            self._advance(stage, handlers[stage], runs)

    def _advance(self, stage: str, handler: Stage, runs: Sequence[date]) -> None:
        """Execute a stage for all pending runs that haven't completed it, retrying on failure."""
        for retries_left in range(self.retries, -1, -1):
            pending_runs = [
                run
                for run in runs
                if self.status(run) == "pending"
                and stage not in self.ledger.stages(run)
            ]
            try:
                self.ledger.record(stage, handler(pending_runs) if pending_runs else {})
                return
            except Exception:
                if not retries_left:
                    raise
                log.exception(
                    "stage %s failed; trying again in %s seconds",
                    stage,
                    self.retry_seconds,
                )
                time.sleep(self.retry_seconds)

    def _clean(
        self, bronze_df: DataFrame, runs: list[date]
    ) -> dict[date, StageOutcome]:
        return {run: {"problem": "no_rows"} for run in runs} | refine.clean(
            self.lake, bronze_df
        )

    def _score(self, runs: list[date]) -> dict[date, StageOutcome]:
        refine.score(self.lake, self.lake.silver.read(runs))
        return {run: {} for run in runs}

    def _store_dimensions(self, runs: list[date]) -> dict[date, StageOutcome]:
        self.warehouse.reload()
        validation = load.admit(self.warehouse, self.lake.gold.read(runs))
        # Record rejected runs before writing anything. Otherwise a run revalidated after a restart could
        # pass because of a city that was only inserted by a later run.
        self.ledger.record(
            "dimensions",
            {run: {"problem": rule} for run, rule in validation.refused.items()},
        )
        load.store_dimensions(self.warehouse, validation)
        return {run: {} for run in runs if run not in validation.refused}

    def _store_facts(self, runs: list[date]) -> dict[date, StageOutcome]:
        self.warehouse.reload()
        written_counts = load.store_facts(self.warehouse, self.lake.gold.read(runs))
        return {run: {"facts_written": written_counts[run]} for run in runs}
