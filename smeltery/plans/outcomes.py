"""Concurrent execution of job steps, where a failure skips only downstream steps."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"
MAX_PARALLEL_STEPS = 6

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The final status of a step, with the reason if it failed or was skipped."""

    name: str
    status: str
    detail: str = ""
    error: Exception | None = None


def run_steps(
    spark: SparkSession,
    names: Iterable[str],
    step_fn: Callable[[str], object],
    dependencies: Mapping[str, Iterable[str]] | None = None,
) -> list[Outcome]:
    """Call ``step_fn`` for each name once its ``dependencies`` have succeeded."""
    graph = {name: list((dependencies or {}).get(name, ())) for name in names}
    results: dict[str, Outcome] = {}

    def run_step(name: str) -> Outcome:
        unmet_deps = [dep for dep in graph[name] if results[dep].status != DONE]
        if unmet_deps:
            return Outcome(name, SKIPPED, f"needs {', '.join(unmet_deps)}")
        try:
            step_fn(name)
        except Exception as error:
            _log.exception("%s failed", name)
            first_line = str(error).strip().partition("\n")[0]
            return Outcome(name, FAILED, f"{type(error).__name__}: {first_line}", error)
        _log.debug("%s done", name)
        return Outcome(name, DONE)

    sorter = TopologicalSorter(graph)
    sorter.prepare()
    running: set[Future] = set()
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        while sorter.is_active():
            for name in sorter.get_ready():
                # Propagate the caller's job group and scratch directory scope to the worker thread.
                thread_target = inheritable_thread_target(spark)(run_step)
                running.add(pool.submit(copy_context().run, thread_target, name))
            finished, running = wait(running, return_when=FIRST_COMPLETED)
            for future in finished:
                result = future.result()
                results[result.name] = result
                sorter.done(result.name)
    return [results[name] for name in graph]


def raise_on_failure(results: Iterable[Outcome]) -> None:
    """Raise a single error listing all failed steps, chained from the first failure."""
    failures = [result for result in results if result.status == FAILED]
    if failures:
        summary = "\n".join(f"{result.name}: {result.detail}" for result in failures)
        raise RuntimeError(summary) from failures[0].error


def require_settings(**settings: object) -> None:
    """Raise a single ``ValueError`` listing any missing or blank settings."""
    missing = [name for name, value in settings.items() if not str(value or "").strip()]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")
