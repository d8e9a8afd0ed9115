"""Fault injection for testing how a rerun recovers from a partially completed job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tickerloom.sources.tables import Table


@contextmanager
def stopped_at(table_name, after_writing=False):
    """Inject a failure just before or after the first write to the table and assert the block raises it."""
    original_write = Table._write

    def write_with_fault(table, *args, **kwargs):
        if table.dataset.name != table_name or after_writing:
            original_write(table, *args, **kwargs)
        if table.dataset.name == table_name:
            raise InterruptedError("stopped on purpose")

    with patch.object(Table, "_write", write_with_fault):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
