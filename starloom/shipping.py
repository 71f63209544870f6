"""Distribute this package to executors, so tasks can import it without it being installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.files import write_bytes_atomic
from starloom.scratch import application_folder

_shipped_applications: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to all current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        # A package that isn't a directory was submitted as an archive, which Spark distributes itself.
        if sc.applicationId in _shipped_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{application_folder(spark).path}/{package_dir.name}-modules.zip"
        write_bytes_atomic(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)
