"""Fault injection that simulates an application crash during a write."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from rankmargin.sources.filesystem import HadoopDirectory


class SimulatedCrash(Exception):
    pass


def crash_at_commit(
    commit_number: int, after_rename: bool = False
) -> AbstractContextManager:
    """Fail the n-th commit after its data is written, just before or after the publishing rename."""
    call_counter = count(1)
    original_rename = HadoopDirectory.rename

    def failing_rename(directory: HadoopDirectory, source: str, target: str) -> None:
        should_crash = next(call_counter) == commit_number
        if after_rename or not should_crash:
            original_rename(directory, source, target)
        if should_crash:
            raise SimulatedCrash("simulated crash")

    return patch.object(HadoopDirectory, "rename", failing_rename)
