"""Report the number of rows written while a load is running.

Each task adds its row count to an accumulator, which Spark sends to the driver on task success.
Counts are keyed by partition, so retried tasks are counted once and the total never decreases.
"""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

# Pickle this module by value so that executors do not need filmloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Progress:
    """The number of rows written to a table so far. ``is_total`` marks a write's final update."""

    table_name: str
    rows_loaded: int
    seconds: float
    is_total: bool = False


ProgressCallback = Callable[[Progress], None] | None


class _PartitionCountsParam(AccumulatorParam):
    def zero(self, value):
        return {}

    def addInPlace(self, counts, updates):
        counts.update(updates)
        return counts


class ProgressTracker:
    """Times one write and reports its running row count to the optional ``on_progress`` callback.

    Callbacks run in order on a dedicated thread, so a slow callback never blocks a task.
    """

    def __init__(self, table: str, on_progress: ProgressCallback):
        self._table = table
        self._on_progress = on_progress
        self._started = time.monotonic()
        self._parts: dict[int, int] = {}
        self._n_rows = 0
        self._lock = Lock()
        self._caller = ThreadPoolExecutor(1)
        self._calls: list[Future] = []

    @property
    def seconds(self) -> float:
        return time.monotonic() - self._started

    def update(self, rows_by_part: Mapping[int, int]) -> None:
        """Record the rows written per part without double-counting rows already reported."""
        with self._lock:
            for part, n_rows in rows_by_part.items():
                if (delta := n_rows - self._parts.get(part, 0)) > 0:
                    self._parts[part] = n_rows
                    self._n_rows += delta
                    self._report(self._n_rows)

    def watch(self, df: DataFrame) -> DataFrame:
        """Return the same rows, instrumented so that each write task reports its row count.

        Only a boolean flag per row is sent to the Python worker.
        """
        if self._on_progress is None:
            return df
        accumulator = df.sparkSession.sparkContext.accumulator(
            self, _PartitionCountsParam()
        )

        @arrow_udf("boolean")
        def count_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            n_rows = 0
            for flags in batches:
                n_rows += len(flags)
                accumulator.add({TaskContext.get().partitionId(): n_rows})
                yield flags

        return df.filter(count_rows.asNondeterministic()(lit(True)))

    def finish(self, n_rows: int) -> None:
        """Report the total, wait for pending callbacks and re-raise the first callback error."""
        self._report(n_rows, is_total=True)
        for future in self._calls:
            future.result()

    def close(self) -> None:
        """Stop reporting progress, even if a task from a failed write succeeds later."""
        with self._lock:
            self._on_progress = None
        self._caller.shutdown()

    def _report(self, n_rows: int, is_total: bool = False) -> None:
        if self._on_progress:
            progress = Progress(self._table, n_rows, self.seconds, is_total)
            self._calls.append(self._caller.submit(self._on_progress, progress))
