"""Distribute this package to the executors so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import allocate_temp_dir

PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package source once per SparkContext, so executors do not need it installed.

    Does nothing if the package was imported from an archive, because ``--py-files`` has already
    distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    temp_dir = Folder(spark, allocate_temp_dir(spark))
    temp_dir.write_bytes(f"{PACKAGE_DIR.name}.zip", buffer.getvalue())
    sc.addPyFile(f"{temp_dir.path}/{PACKAGE_DIR.name}.zip")
    _shipped_contexts.add(sc)
