"""Backlog processing in steps of bounded size, for streams that need their rows in order.

Spark can limit a micro-batch only by whole files in arrival order, which for a bulk export is
unrelated to row order. These streams therefore read all pending files at once and split an
oversized batch into time ranges instead. Each step is committed separately.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import materialize
from skyledger.sources import paths

_EARLIEST, _LATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class ArrivalOrder:
    """Orders rows by the SQL timestamp expression ``instant``.

    If ``unit`` is set, rows are grouped by that column and ordered by their group's latest time.
    """

    instant: str
    unit: str | None = None

    def placed(self, df: DataFrame) -> DataFrame:
        """Add ``_place``, each row's sort key in epoch seconds."""
        epoch_seconds = F.coalesce(F.unix_seconds(F.expr(self.instant)), F.lit(0))
        if self.unit is None:
            return df.withColumn("_place", epoch_seconds)
        return df.join(
            df.groupBy(self.unit).agg(F.max(epoch_seconds).alias("_place")), self.unit
        )


@dataclass
class _BacklogProgress:
    """Checkpoint of a micro-batch: its first step ID, split points and completed step count."""

    batch_id: int
    first_step: int
    cuts: list[int] = field(default_factory=list)
    done: int = 0

    @property
    def next_step(self) -> int:
        return self.first_step + len(self.cuts) + 1


class Backlog:
    """Splits micro-batches into consecutively numbered steps, checkpointing at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, order: ArrivalOrder, step_bytes: int
    ):
        self._spark = spark
        self._path = path
        self._order = order
        self._step_bytes = step_bytes

    def steps_taken(self) -> int:
        """Return the total number of steps across all micro-batches so far."""
        progress = self._progress()
        return progress.next_step if progress else 0

    def steps(
        self, batch_df: DataFrame, batch_id: int
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield the rows and ID of each pending step. Advancing the iterator commits that step.

        Spark commits the last step along with its micro-batch. Rows from the same second are never
        split across steps.
        """
        progress, sorted_df = self._progress(), None
        if not progress or progress.batch_id != batch_id:
            progress = _BacklogProgress(
                batch_id, progress.next_step if progress else batch_id
            )
            if _estimate_size_in_bytes(batch_df) > self._step_bytes:
                sorted_df = self._stored(batch_df)
                progress.cuts = self._cuts(sorted_df)
        bounds = [_EARLIEST, *progress.cuts, _LATEST]
        if progress.cuts and sorted_df is None:
            sorted_df = self._stored(batch_df)
        for step in range(progress.done, len(bounds) - 1):
            progress.done = step
            paths.write_marker(self._spark, self._path, json.dumps(asdict(progress)))
            in_range = F.col("_place").between(bounds[step] + 1, bounds[step + 1])
            step_df = (
                batch_df
                if sorted_df is None
                else sorted_df.filter(in_range).drop("_place")
            )
            yield step_df, progress.first_step + step

    def _progress(self) -> _BacklogProgress | None:
        marker = paths.read_marker(self._spark, self._path)
        return _BacklogProgress(**json.loads(marker)) if marker else None

    def _stored(self, batch_df: DataFrame) -> DataFrame:
        """Sort and materialize the batch once, so each step's scan can skip other steps' rows."""
        return materialize(self._order.placed(batch_df).orderBy("_place"), "backlog")

    def _cuts(self, sorted_df: DataFrame) -> list[int]:
        num_steps = _estimate_size_in_bytes(sorted_df) // self._step_bytes + 1
        quantiles = F.percentile_approx(
            "_place", [(step + 1) / num_steps for step in range(num_steps)]
        )
        return sorted(set(sorted_df.agg(quantiles).first()[0] or []))[:-1]


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
