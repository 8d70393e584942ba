"""Row counts for the log, taken while a job runs and not by extra passes over the data."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hourloom.operators.checks import build_row_count_aggs

log = logging.getLogger(__name__)


class StageRowCounter:
    """Counts the rows that pass the stages of one action. It costs nothing unless INFO is on."""

    def __init__(self) -> None:
        self._stages: dict[str, Observation] = {}

    def count(
        self, df: DataFrame, stage: str, rules: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Count the rows of `df`, and those that meet each of `rules`, as they pass."""
        if not log.isEnabledFor(logging.INFO):
            return df
        self._stages[stage] = Observation()
        return df.observe(
            self._stages[stage],
            F.count("*").alias("rows"),
            *build_row_count_aggs(rules or {}),
        )

    def write(self) -> None:
        """Log the counts. Call this after the action, since it waits for them."""
        for stage, observation in self._stages.items():
            counts = ", ".join(
                f"{count} {name}" for name, count in observation.get.items()
            )
            log.info("%s: %s", stage, counts)
