"""Fault injection helpers that simulate a process crash partway through a job."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from ledgermill.sources.filesystem import FileSystem


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_when(is_last_move: Callable[[str], bool]) -> Iterator[None]:
    """Raise `Stopped` right after the first rename whose target matches the predicate. All later renames fail."""
    original_move, stopped_at = FileSystem.move, []

    def move_until_stopped(fs: FileSystem, source: str, target: str) -> None:
        if not stopped_at:
            original_move(fs, source, target)
            if is_last_move(target):
                stopped_at.append(target)
        if stopped_at:
            raise Stopped(stopped_at[0])

    with mock.patch.object(FileSystem, "move", move_until_stopped):
        yield


def interrupt_after_renames(max_renames: int, job: Callable[[], object]) -> bool:
    """Run a job and interrupt it after `max_renames` renames. Return False if it finishes first."""
    rename_counter = itertools.count(1)
    with stop_when(lambda _: next(rename_counter) >= max_renames):
        try:
            job()
        except Stopped:
            return True
    return False


@contextmanager
def tripwires() -> Iterator[set[str]]:
    """Yield a mutable set of directories. Each triggers one failure, right after the next write commits under it."""
    original_move = FileSystem.move
    failure_dirs = set()

    def move_and_inject_failure(fs: FileSystem, source: str, target: str) -> None:
        original_move(fs, source, target)
        for directory in list(failure_dirs):
            if (
                f"{directory}/" in target
                and "/ready/" in target
                and "/draft/" in source
            ):
                failure_dirs.discard(directory)
                raise Stopped(target)

    with mock.patch.object(FileSystem, "move", move_and_inject_failure):
        yield failure_dirs
