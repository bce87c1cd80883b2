"""Storage fault injection for testing the state left by an interrupted job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from tillroll.storage import Storage


class OutageError(OSError):
    """A simulated storage failure."""


@contextmanager
def failing_moves(should_fail: Callable[[str], bool]) -> Iterator[None]:
    """Make ``Storage.move`` raise whenever ``should_fail(destination)`` is true."""
    original_move = Storage.move

    def faulty_move(storage: Storage, source: str, destination: str) -> None:
        if should_fail(destination):
            raise OutageError(f"made-up outage at {destination}")
        original_move(storage, source, destination)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "move", faulty_move)
        yield
