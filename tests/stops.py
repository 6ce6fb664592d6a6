"""Fault injection that fails a job after a batch's files are written but before its commit marker is created."""

from contextlib import contextmanager

import pytest

from marginbook.sources import files


@contextmanager
def stopped_at(*parts: str):
    """Inject and expect a failure just before the block commits the version whose path contains all `parts`."""
    original_make_marker = files.make_marker

    def make_marker_or_fail(spark, path):
        if all(part in path for part in parts):
            raise InterruptedError("stopped by the test")
        original_make_marker(spark, path)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(files, "make_marker", make_marker_or_fail)
        yield
