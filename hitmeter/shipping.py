"""Distribution of this package to the Python workers on all executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from hitmeter.files import Folder
from hitmeter.scratch import create_scratch_folder

ARCHIVE_NAME = "hitmeter-workers.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to current and future executors, once per application.

    Skipped if the package was loaded from an archive, since `--py-files` already distributed it.
    """
    package_dir = Path(__file__).resolve().parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark))
    folder.write_bytes(ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{ARCHIVE_NAME}")
    _shipped_contexts.add(spark.sparkContext)
