"""Pipelined execution: jobs run concurrently but pass through each stage in submission order."""

import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 4


class Turn:
    """Orders a job's stages after those of the `previous` job. Jobs only wait for earlier jobs."""

    def __init__(self, stages: Sequence[str], previous: "Turn | None" = None):
        self._left = {stage: threading.Event() for stage in stages}
        self._previous = previous

    def wait_for(self, stage: str) -> None:
        """Block until all earlier jobs have finished the stage."""
        predecessor = self._previous
        while predecessor:
            predecessor._left[stage].wait()
            predecessor = predecessor._previous

    def leave(self, stage: str) -> None:
        """Signal to later jobs that this job has finished the stage and all preceding stages."""
        for name, done_event in self._left.items():
            done_event.set()
            if name == stage:
                break


def run_pipelined(
    spark: SparkSession,
    stages: Sequence[str],
    job: Callable[[Item, Turn], Result],
    items: Iterable[Item],
) -> list[Result]:
    """Run `job` for each item with bounded concurrency. A job releases all its stages on exit."""

    def run_job(item: Item, turn: Turn) -> Result:
        try:
            return job(item, turn)
        finally:
            turn.leave(stages[-1])

    pool, turn, futures = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS), None, []
    try:
        for item in items:
            turn = Turn(stages, turn)
            futures.append(
                pool.submit(inheritable_thread_target(spark)(run_job), item, turn)
            )
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
