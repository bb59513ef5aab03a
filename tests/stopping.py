"""Fault injection for simulating a job crash around a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from helpside.sources import filesystem

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(table_name: str, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure after a table write: pre-commit, or post-commit if ``committed``."""
    original_touch = filesystem.touch

    def failing_touch(spark, path: str) -> None:
        if committed or f"/{table_name}/" not in path:
            original_touch(spark, path)
        if f"/{table_name}/" in path:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(filesystem, "touch", failing_touch)
        yield
