"""Path utilities for any file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a file or directory name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class StoragePath:
    """A path with basic file and directory operations, backed by Hadoop's ``FileSystem``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self._location}/{name}")

    @property
    def parent(self) -> "StoragePath":
        return StoragePath(self.spark, self._location.rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names visible to Spark, or [] if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: "StoragePath") -> None:
        """Atomically rename this path, failing if ``target`` already exists."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(str(target))
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_file = self.parent / unique_name("_draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class StagingFolder(StoragePath):
    """Context manager for a unique, hidden staging directory that is recursively deleted on exit."""

    def __init__(self, parent: StoragePath):
        super().__init__(parent.spark, str(parent / unique_name("_staging")))

    def __enter__(self) -> "StagingFolder":
        return self

    def __exit__(self, *_) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
