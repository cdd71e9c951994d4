"""File system operations not covered by Spark's readers and writers."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system, resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def count_entries(self, pattern: str = "*") -> int:
        """Count the files and folders directly under this folder that match the glob ``pattern``."""
        return len(self._files.globStatus((self / pattern)._location) or ())

    def read_text(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._files.open(file._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Create or overwrite a small text file in this folder."""
        stream = self._files.create((self / name)._location, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Folder):
    """A folder created by this application. These are the only folders that the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
