"""Distribute this package to the executors for jobs whose tasks run its NumPy code."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from peerloom.functions.scratch import write_scratch_file

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(package_dir.parent)),
                    source_file.read_bytes(),
                )
        sc.addPyFile(
            write_scratch_file(spark, f"{package_dir.name}.zip", buffer.getvalue())
        )
        _shipped_app_ids.add(sc.applicationId)
