"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from pyspark.sql import SparkSession


class Files:
    """Directory listings, renames and marker files. Data files are always read and written by Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in listings."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def any_file(self, directory: str) -> str | None:
        """Return the path of an arbitrary file in ``directory``, or None if the directory is missing or empty."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return None
        entries = fs.listStatusIterator(hadoop_path)
        return entries.next().getPath().toString() if entries.hasNext() else None

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        return [
            entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []
        ]

    def count_matches(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        return len(fs.globStatus(hadoop_path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        fs, hadoop_path = self.locate(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a small file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_marker(self, path: str, text: str = "") -> None:
        """Atomically create a small marker file containing ``text``."""
        write_path = f"{path}.draft" if text else path
        self.write_bytes(write_path, text.encode())
        if text:
            self.rename(write_path, path)

    def read_marker(self, path: str) -> str | None:
        """Return the contents of a marker file, or None if it does not exist."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
