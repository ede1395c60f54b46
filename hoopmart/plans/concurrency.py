"""Run independent Spark jobs concurrently, so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], object]],
    dependencies: Mapping[str, Iterable[str]] | None = None,
) -> dict:
    """Run each step once the earlier steps in `dependencies[name]` finish. Return results by name.

    If a step fails, its downstream steps are skipped and the error is raised after the rest finish.
    """
    futures: dict[str, Future] = {}

    def run_step(step: Callable[[], object], upstream: list[Future]) -> object:
        for future in upstream:
            future.result()
        return step()

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        for name, step in steps.items():
            upstream = [
                futures[dep]
                for dep in (dependencies or {}).get(name, ())
                if dep in futures
            ]
            # Wrap each step separately: threads must not share Spark's local properties.
            target = inheritable_thread_target(spark)(run_step)
            futures[name] = pool.submit(copy_context().run, target, step, upstream)
    return {name: future.result() for name, future in futures.items()}
