"""Optimistic concurrency for jobs that share a warehouse: on a write conflict, retry against the latest state."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from formflow.storage.warehouse import ConcurrentWriteError

MAX_ATTEMPTS = 5


def retry_on_conflict[Result](job: Callable[[], Result]) -> Result:
    """Run a job, retrying if another job commits first. The job must open or refresh its warehouse on each attempt."""
    for _ in range(MAX_ATTEMPTS - 1):
        with suppress(ConcurrentWriteError):
            return job()
    return job()
