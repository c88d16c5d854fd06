"""Fault injection that interrupts a job at the worst-case point: just before or after it marks a step as complete."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from rationlens.sources import files


@contextmanager
def stopped_at(note: str, written: bool = False) -> Iterator[None]:
    """Inject and expect a failure when the block writes a non-empty marker file whose path ends with ``note``."""
    original_write_note = files.write_note

    def write_or_fail(spark, path, content):
        should_fail = bool(content) and path.endswith(note)
        if written or not should_fail:
            original_write_note(spark, path, content)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_note", write_or_fail)
        yield
