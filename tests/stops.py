"""Fault injection that interrupts a running job to simulate a node failure."""

from contextlib import contextmanager
from itertools import count
from types import ModuleType

import pytest


@contextmanager
def stopped_before_writing(module: ModuleType, table: str, after: int = 0):
    """Allow ``module`` to write ``table`` ``after`` times, then fail the next write and expect the block to raise."""
    original_write_table = module.write_table
    write_counter = count()

    def write_or_fail(df, path, *args, **options):
        if path.endswith(f"/{table}") and next(write_counter) >= after:
            raise OSError("stopped for the test")
        original_write_table(df, path, *args, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(module, "write_table", write_or_fail)
        yield
