"""Make this package importable on executors where it is not installed."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tallywave.sources.files import Files
from tallywave.sources.workspace import Workspace

_lock = threading.Lock()
_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to Python workers via shared storage, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_applications:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = Workspace(spark, "package").path("tallywave-sources.zip")
        Files(spark).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
