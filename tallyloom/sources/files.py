"""File utilities for any file system accessible to Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory; fail if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class UniqueFolder(Folder):
    """A directory with a unique random name. Its contents belong to the current run, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._made = self._hadoop_path(self.path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._made, True)


class TemporaryFolder(UniqueFolder):
    """A new, empty directory that is deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-")
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._made)
        super().discard()
