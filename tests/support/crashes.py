"""Fault injection for simulating a job crash at commit time."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from rowrelay.sources.files import Folder


@contextmanager
def crash_at_commit(should_crash=lambda path: True):
    """Assert that the block fails at the first commit whose path matches ``should_crash``.

    The failure is injected after the data files are written but before they are committed.
    """
    original_publish = Folder.publish_text

    def publish_or_crash(folder, name, text):
        if should_crash(f"{folder.path}/{name}"):
            raise InterruptedError("crash made up by the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_crash)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="crash made up"
        ):
            yield
