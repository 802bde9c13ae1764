"""Fault injection that interrupts a job after a table's files are written but before they are published."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tallyworks.sources import files


class Stopped(Exception):
    """Raised to simulate a job interruption."""


@contextmanager
def stop_before_publishing(table: str) -> Iterator[None]:
    original_create_json = files.create_json

    def create_json_or_raise(spark, path, content):
        if f"/{table}/" in path:
            raise Stopped(path)
        original_create_json(spark, path, content)

    with patch.object(files, "create_json", create_json_or_raise):
        yield
