"""Distribute the library's modules to Spark executors."""

from __future__ import annotations

import io
import weakref
import zipfile
from importlib.resources import files

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tarmac.storage.folders import Location
from tarmac.workspace import new_run_dir

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip Tarmac's modules and ship them to the executors, so it need not be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    folders = [("tarmac", files("tarmac"))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    zip_location = Location(spark, f"{new_run_dir(spark, 'tarmac')}.zip")
    zip_location.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.qualified_uri())
    _shipped_contexts.add(spark.sparkContext)
