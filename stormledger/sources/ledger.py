"""A durable record of each run's completed stages and their outcomes."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from stormledger.sources.files import Journal

StageOutcome = dict[str, Any]

SNAPSHOT_INTERVAL = 32

_CHANGED = "changed"


class RunLedger:
    """Tracks stage outcomes for each run, with atomic updates.

    Completing a stage writes a delta with only the affected runs. Every ``SNAPSHOT_INTERVAL``-th entry is a full
    snapshot, so loading the ledger reads at most that many files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)
        entry, updates = self._journal.latest() or {}, {}
        index = self._journal.length - 1
        while _CHANGED in entry:
            index -= 1
            entry, updates = self._journal.entry(index), entry[_CHANGED] | updates
        self._runs: dict[str, dict[str, StageOutcome]] = entry | updates

    def runs(self) -> list[date]:
        """Return all runs with at least one completed stage, oldest first."""
        return sorted(map(date.fromisoformat, self._runs))

    def stages(self, run: date) -> dict[str, StageOutcome]:
        """Return the outcome of each completed stage of a run."""
        return self._runs.get(str(run), {})

    def record(self, stage: str, outcomes: Mapping[date, StageOutcome]) -> None:
        """Record the outcome of a completed stage for each given run."""
        if updates := {
            str(run): self.stages(run) | {stage: outcome}
            for run, outcome in outcomes.items()
        }:
            self._journal.save(
                {_CHANGED: updates}
                if self._journal.length % SNAPSHOT_INTERVAL
                else self._runs | updates
            )
            self._runs |= updates

    def reopen(self, runs: Collection[date]) -> None:
        """Reset the given runs so they restart from their first stage."""
        remaining_runs = {
            run: stages
            for run, stages in self._runs.items()
            if date.fromisoformat(run) not in runs
        }
        self._journal.save(remaining_runs)
        self._runs = remaining_runs
