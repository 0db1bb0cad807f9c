"""Fault injection that simulates a job failing mid-write."""

import shutil
from contextlib import contextmanager

import pytest

from kpimart.storage.table import Table


@contextmanager
def stopped_while_writing(table_name: str):
    """Inject a failure into the write to ``table_name`` and assert that the enclosed job raises it.

    An append fails after writing one row. An overwrite fails after deleting the old data, before writing the new.
    """
    original_write = Table._write

    def failing_write(table, df, mode, partitions="STATIC"):
        if table.spec.name != table_name:
            return original_write(table, df, mode, partitions)
        if mode == "append":
            original_write(table, df.limit(1), mode, partitions)
        else:
            for partition_values in (
                df.select(*table.spec.partition_by).distinct().collect()
            ):
                partition_dirs = (
                    f"{key}={value}"
                    for key, value in zip(table.spec.partition_by, partition_values)
                )
                shutil.rmtree(
                    "/".join([table.path.removeprefix("file:"), *partition_dirs]),
                    ignore_errors=True,
                )
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
