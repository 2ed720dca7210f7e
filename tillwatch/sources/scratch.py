"""Temporary directories that are cleaned up when the Python process exits."""

from __future__ import annotations

import atexit
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from tillwatch.session import get_shared_dir
from tillwatch.sources.files import Folder


def allocate_temp_dir(spark: SparkSession) -> str:
    """Return a unique path in the cluster's shared directory. The path is deleted on exit."""
    shared = Folder(spark, get_shared_dir(spark))
    name = shared.fresh_name("tillwatch-")
    atexit.register(_remove_temp_dir, shared, name)
    return f"{shared.path}/{name}"


def _remove_temp_dir(shared: Folder, name: str) -> None:
    with suppress(Py4JError, ConnectionError):
        shared.remove_own(name)
