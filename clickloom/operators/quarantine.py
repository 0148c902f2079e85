"""Quarantine invalid rows so that they neither fail a job nor get dropped silently."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from clickloom.runtime import store

PROBLEM_COLUMN = "problem"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """An operator's output rows and rejected rows. Each reject has a ``problem`` from a small fixed set of reasons."""

    rows: DataFrame
    rejects: DataFrame

    @classmethod
    def split(
        cls, flagged_df: DataFrame, valid_cols: Sequence, reject_cols: Sequence
    ) -> ValidationResult:
        """Split into valid rows (null ``problem``) and rejects, selecting the given columns for each."""
        problem = col(PROBLEM_COLUMN)
        return cls(
            flagged_df.where(problem.isNull()).select(*valid_cols),
            flagged_df.where(problem.isNotNull()).select(*reject_cols, problem),
        )

    @classmethod
    def split_stored(
        cls, parsed_df: DataFrame, place: Sequence[str], evidence: str
    ) -> ValidationResult:
        """Materialize the result of an expensive parse and :meth:`split` it, so the input is parsed only once.

        Only the rejects keep the raw input column ``evidence``. They also include the source location columns
        listed in ``place``.
        """
        pruned_df = parsed_df.withColumn(
            evidence, when(col(PROBLEM_COLUMN).isNotNull(), col(evidence))
        )
        valid_cols = [
            name for name in parsed_df.columns if name not in (evidence, PROBLEM_COLUMN)
        ]
        return cls.split(store(pruned_df, "parsed"), valid_cols, [*place, evidence])

    def quarantine(self, path: str) -> DataFrame:
        """Overwrite ``path`` with the rejects as Parquet, log the count per reason, and return the output rows."""
        self.rejects.write.mode("overwrite").parquet(path)
        quarantined_df = self.rejects.sparkSession.read.schema(
            self.rejects.schema
        ).parquet(path)
        _log_reject_counts(quarantined_df, f"set aside in {path}")
        return self.rows

    def where(self, condition: Column) -> ValidationResult:
        """Filter both the output rows and the rejects by a condition on their shared columns."""
        return ValidationResult(
            self.rows.where(condition), self.rejects.where(condition)
        )

    def require_survivors(self, description: str) -> None:
        """Raise ValueError if there are rejects but no valid rows, which suggests a misconfigured input."""
        if self.rows.isEmpty() and (
            reject := self.rejects.select(PROBLEM_COLUMN).first()
        ):
            raise ValueError(
                f"all {description} were rejected, for example because {reject[PROBLEM_COLUMN]}"
            )

    def report(self) -> DataFrame:
        """Log the reject count per reason and return the output rows."""
        _log_reject_counts(self.rejects, "found")
        return self.rows


def _log_reject_counts(rejects: DataFrame, outcome: str) -> None:
    for problem, count in sorted(rejects.groupBy(PROBLEM_COLUMN).count().collect()):
        log.warning("%s: %d %s", problem, count, outcome)
