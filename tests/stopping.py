"""Fault injection helpers that stop a job at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from clickloom.sources.keyed import KeyedTable


class Stopped(Exception):
    """Raised to simulate an application crash."""


def stop(*arguments):
    raise Stopped


@contextmanager
def stop_after_write(folder: str, nth: int):
    """Raise `Stopped` just after the nth write to a keyed table under `folder` has been committed."""
    original_write = KeyedTable._write
    write_counter = count(1)

    def write_then_stop(table, *arguments):
        original_write(table, *arguments)
        if table.path.startswith(folder) and next(write_counter) == nth:
            raise Stopped

    with mock.patch.object(KeyedTable, "_write", write_then_stop):
        yield
