"""Run independent Spark jobs of one run side by side.

Writing several tables that do not depend on each other (the reports of a
refresh, the tables of a mart rebuild) as concurrent jobs keeps the
executors busy while small jobs wait on scheduling and file commits. The
first failure is raised after all jobs finished; nothing is committed then.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: dict[str, Callable[[], object]], workers: int = MAX_CONCURRENT_JOBS
            ) -> dict[str, object]:
    """Run every task (a zero-argument function that starts Spark jobs) and
    return their results by name."""
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    results, errors = {}, []
    for name, future in futures.items():
        try:
            results[name] = future.result()
        except Exception as exc:
            errors.append((name, exc))
    if errors:
        raise errors[0][1]
    return results
